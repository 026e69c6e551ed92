"""Serving report requests: headers view, details view or XML per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key_form
from ledgerflow.operators import documents, reports, sections
from ledgerflow.operators.context import Reporting

STMT = "statement_no"


def requested_output(kind_col) -> F.Column:
    """'headers' or 'details' (case and trailing blanks ignored); anything else is 'xml'."""
    k = F.lower(F.rtrim(kind_col))
    return F.when(k == "headers", "headers").when(k == "details", "details").otherwise("xml")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (logged copies count once) with key and output kind."""
    return (requests.select("request_id", key_form(STMT).alias(STMT),
                            requested_output(F.col("output_kind")).alias("output"))
            .dropDuplicates(["request_id"]))


def serve_report_requests(requests: DataFrame, reporting: Reporting) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Answer each request from the store; build each output only for its requests.

    Returns ``(answers, outputs)``: one answer row per request (``found`` and
    the number of ``rows`` its output holds) and the three outputs, each
    restricted to the statements requested with that kind.
    """
    reqs = normalized_requests(requests)
    wanted = {k: reqs.where(F.col("output") == k).select(STMT).distinct() for k in ("headers", "details", "xml")}
    enriched, totals, lines = reporting.enriched, reporting.totals, reporting.reportable
    e_h = enriched.join(wanted["headers"], STMT, "left_semi")
    headers = reports.headers_view(e_h, totals)
    details = reports.details_view(lines.join(wanted["details"], STMT, "left_semi"))
    e_x = enriched.join(wanted["xml"], STMT, "left_semi")
    x_lines = lines.join(wanted["xml"], STMT, "left_semi")
    heads = documents.document_heads(e_x, reporting.generated_at, reporting.tns_uri, reporting.etd_uri)
    xml = documents.render_documents(heads, sections.line_item_rows(x_lines),
                                     sections.control_block_section(e_x, totals))
    counts = (headers.groupBy(STMT).agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit("headers"))
              .unionByName(details.groupBy(STMT).agg(F.count(F.lit(1)).alias("rows"))
                           .withColumn("output", F.lit("details")))
              .unionByName(xml.groupBy(STMT).agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit("xml"))))
    found = reporting.store.statements.select(STMT).distinct().withColumn("found", F.lit(True))
    answers = (reqs.join(found, STMT, "left").join(counts, [STMT, "output"], "left")
               .select("request_id", STMT, "output", F.coalesce("found", F.lit(False)).alias("found"),
                       F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    return answers, {"headers": headers, "details": details, "xml": xml}


def report_rows(outputs: dict[str, DataFrame]) -> DataFrame:
    """The outputs of ``serve_report_requests`` as one table: ``statement_no, output, line_no, fields, xml``.

    ``fields`` holds a view's values as text, in the view's column order.
    """
    def rows(output: str, line_no: F.Column, fields: F.Column, xml: F.Column) -> DataFrame:
        return outputs[output].select(STMT, F.lit(output).alias("output"), line_no.cast("int").alias("line_no"),
                                      fields.cast("array<string>").alias("fields"), xml.cast("string").alias("xml"))

    def texts(output: str) -> F.Column:
        return F.array(*[F.col(c).cast("string") for c in outputs[output].columns])

    none = F.lit(None)
    return (rows("headers", none, texts("headers"), none)
            .unionByName(rows("details", F.col("line_no"), texts("details"), none))
            .unionByName(rows("xml", none, none, F.col("xml"))))


def report(reporting: Reporting, statement_nos: list[str], output: str = "xml") -> DataFrame:
    """The chosen output (``xml``, ``headers`` or ``details``) of the given statements; unknown ones give no rows."""
    spark = reporting.store.statements.sparkSession
    asked = spark.createDataFrame([(i, number, output) for i, number in enumerate(statement_nos)],
                                  f"request_id bigint, {STMT} string, output_kind string")
    return report_rows(serve_report_requests(asked, reporting)[1])

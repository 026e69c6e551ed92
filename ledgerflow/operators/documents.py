"""Rendering JPK_WB documents and reading filed ones back.

A document is assembled from fragments, each rendered by ``to_xml`` where
its data lives: the head (filing header, entity, account, balances) once per
statement, one ``WyciagWiersz`` per line, and the control block.  Line
fragments are concatenated in line-number order in two steps, first within
chunks of ``chunk_lines`` consecutive line numbers and then the chunks, so
the concatenation work of a statement with very many lines is spread over
tasks.  Line numbers are unique within a stored statement, so their order is
the document order and no rank is needed.
Only the finished document, which the format defines as one value, is whole
in one row.

Namespaces are declared once, on the root.  Element text is escaped by
``to_xml``; characters XML cannot carry are removed first; NULL values give
no element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.format import xml_text
from ledgerflow.operators import sections
from ledgerflow.operators.sequence import ordered_prefix
from ledgerflow.schemas import DEFAULT_GENERATED_AT, ETD_URI, FILING_PURPOSE, TNS_URI

STMT = "statement_no"
XML_OPTIONS = {"validateName": "false", "indent": ""}
XML_READ_OPTIONS = {"rowTag": "tns:JPK", "ignoreSurroundingSpaces": "false", "nullValue": "\u0000"}
CHUNK_LINES = 4096
ADDRESS_TAGS = ["KodKraju", "Wojewodztwo", "Powiat", "Gmina", "Ulica", "NrDomu", "NrLokalu", "Miejscowosc",
                "KodPocztowy", "Poczta"]


def _xml(struct_col, row_tag: str):
    """One element rendered by ``to_xml``, without the line break it appends."""
    return F.regexp_replace(F.to_xml(struct_col, {**XML_OPTIONS, "rowTag": row_tag}), r"\n\z", "")


def _t(name: str):
    return xml_text(F.col(name))


def document_heads(enriched: DataFrame, generated_at: str = DEFAULT_GENERATED_AT, tns_uri: str = TNS_URI,
                   etd_uri: str = ETD_URI, purpose: str = FILING_PURPOSE) -> DataFrame:
    """``(statement_no, head)``: the opening of each document up to ``Salda``.

    One projection over the enriched statements (one row each), with the
    values of the filing header, entity, account and balance sections.
    """
    h = sections.filing_header_columns(generated_at, purpose)
    i = sections.entity_identity_columns()
    a = sections.entity_address_columns()
    b = sections.balances_columns()
    naglowek = F.struct(
        F.struct(h["schema_version"].alias("_wersjaSchemy"), h["system_code"].alias("_kodSystemowy"),
                 h["form_code"].alias("_VALUE")).alias("tns:KodFormularza"),
        h["form_variant"].alias("tns:WariantFormularza"),
        h["filing_purpose"].alias("tns:CelZlozenia"),
        h["generated_at"].alias("tns:DataWytworzeniaJPK"),
        h["date_from"].alias("tns:DataOd"),
        h["date_to"].alias("tns:DataDo"),
        xml_text(h["currency"]).alias("tns:DomyslnyKodWaluty"),
        xml_text(h["tax_office"]).alias("tns:KodUrzedu"),
    ).alias("tns:Naglowek")
    podmiot = F.struct(
        F.struct(xml_text(i["tax_id"]).alias("etd:NIP"), xml_text(i["full_name"]).alias("etd:PelnaNazwa"),
                 xml_text(i["registry_id"]).alias("etd:REGON")).alias("tns:IdentyfikatorPodmiotu"),
        F.struct(*[xml_text(col).alias(f"etd:{tag}") for tag, col in zip(ADDRESS_TAGS, a.values())]
                 ).alias("tns:AdresPodmiotu"),
    ).alias("tns:Podmiot1")
    rachunek = F.struct(xml_text(sections.account_columns()["account_no"]).alias("tns:NumerRachunku")
                        ).alias("tns:NumerRachunku")
    salda = F.struct(b["opening_balance"].alias("tns:SaldoPoczatkowe"),
                     b["closing_balance"].alias("tns:SaldoKoncowe")).alias("tns:Salda")
    root = F.struct(F.lit(tns_uri).alias("_xmlns:tns"), F.lit(etd_uri).alias("_xmlns:etd"),
                    naglowek, podmiot, rachunek, salda)
    head = F.regexp_replace(_xml(root, "tns:JPK"), r"</tns:JPK>\s*$", "")
    return enriched.select(STMT, head.alias("head"))


def line_fragments(items: DataFrame) -> DataFrame:
    """``(statement_no, line_no, fragment)``: one ``WyciagWiersz`` element per line."""
    item = F.struct(
        F.col("line_no").alias("tns:NumerWiersza"),
        F.col("op_date").alias("tns:DataOperacji"),
        _t("counterparty").alias("tns:NazwaPodmiotu"),
        _t("description").alias("tns:OpisOperacji"),
        F.col("amount").alias("tns:KwotaOperacji"),
        F.col("balance_after").alias("tns:SaldoOperacji"),
    )
    return items.select(STMT, "line_no", _xml(item, "tns:WyciagWiersz").alias("fragment"))


def control_fragments(control: DataFrame) -> DataFrame:
    """``(statement_no, tail)``: the ``WyciagCtrl`` element and the closing root tag."""
    ctrl = F.struct(F.col("line_count").alias("tns:LiczbaWierszy"), F.col("debit_total").alias("tns:SumaObciazen"),
                    F.col("credit_total").alias("tns:SumaUznan"))
    return control.select(STMT, F.concat(_xml(ctrl, "tns:WyciagCtrl"), F.lit("</tns:JPK>")).alias("tail"))


def concat_lines(fragments: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(statement_no, body)``: the line fragments of each statement in line-number order."""
    chunked = (fragments.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))
               .groupBy(STMT, "_chunk")
               .agg(F.expr("listagg(fragment, '') WITHIN GROUP (ORDER BY line_no)").alias("_part")))
    return chunked.groupBy(STMT).agg(F.expr("listagg(_part, '') WITHIN GROUP (ORDER BY _chunk)").alias("body"))


def render_documents(heads: DataFrame, items: DataFrame, control: DataFrame,
                     chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(statement_no, xml)``, one well-formed document per statement.

    ``items`` holds the formatted line values (``sections.line_item_rows``).
    """
    body = concat_lines(line_fragments(items), chunk_lines)
    return (heads.join(body, STMT, "left").join(control_fragments(control), STMT)
            .select(STMT, F.concat("head", F.coalesce("body", F.lit("")), "tail").alias("xml")))


def document_pieces(heads: DataFrame, items: DataFrame, control: DataFrame, block_lines: int = 1000) -> DataFrame:
    """``(statement_no, piece, first_line, last_line, text)``: each document cut into ordered pieces.

    Piece 0 is all before the first line item, then come blocks of
    ``block_lines`` items, and the last piece is the rest.  Joined by piece,
    the texts are the document of ``render_documents``, but no row and no task
    holds more than a block.  ``first_line`` and ``last_line`` are the
    positions of a block's items.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be 1 or more")
    placed = ordered_prefix(line_fragments(items), STMT, "line_no")
    blocks = (placed.groupBy(STMT, (F.floor((F.col("position") - 1) / block_lines) + 1).cast("int").alias("piece"))
              .agg(F.min("position").alias("first_line"), F.max("position").alias("last_line"),
                   F.expr("listagg(fragment, '') WITHIN GROUP (ORDER BY position)").alias("text")))
    count = placed.groupBy(STMT).agg(F.count(F.lit(1)).alias("lines"))
    last = F.ceil(F.coalesce("lines", F.lit(0)) / block_lines) + 1
    no_line = [F.lit(None).cast("int").alias(name) for name in ("first_line", "last_line")]
    tails = control_fragments(control).join(count, STMT, "left").select(
        STMT, last.cast("int").alias("piece"), *no_line, F.col("tail").alias("text"))
    first = heads.select(STMT, F.lit(0).alias("piece"), *no_line, F.col("head").alias("text"))
    return first.unionByName(blocks).unionByName(tails)


LINE_ITEM_SCHEMA = (
    "`tns:WyciagWiersz` array<struct<`tns:NumerWiersza`: string, `tns:DataOperacji`: string, "
    "`tns:NazwaPodmiotu`: string, `tns:OpisOperacji`: string, `tns:KwotaOperacji`: string, "
    "`tns:SaldoOperacji`: string>>"
)


def read_filed_documents(documents: DataFrame) -> DataFrame:
    """One row per ``WyciagWiersz`` of each ``(statement_no, xml)`` document.

    Element texts are kept as they are (no trimming); an absent counterparty
    element gives NULL.
    """
    parsed = documents.select(
        STMT, F.from_xml("xml", LINE_ITEM_SCHEMA,
                         XML_READ_OPTIONS).alias("doc"))
    items = parsed.select(STMT, F.explode("doc.`tns:WyciagWiersz`").alias("i"))
    return items.select(
        STMT,
        F.col("i.`tns:NumerWiersza`").cast("int").alias("line_no"),
        F.col("i.`tns:DataOperacji`").alias("op_date"),
        F.col("i.`tns:NazwaPodmiotu`").alias("counterparty"),
        F.col("i.`tns:OpisOperacji`").alias("description"),
        F.col("i.`tns:KwotaOperacji`").alias("amount"),
        F.col("i.`tns:SaldoOperacji`").alias("balance_after"),
    )


# The elements outside line items that hold a value, by the element around them.
VALUE_ELEMENTS = {
    "tns:Naglowek": ["tns:KodFormularza", "tns:WariantFormularza", "tns:DataOd", "tns:DataDo", "tns:DomyslnyKodWaluty",
                     "tns:KodUrzedu"],
    "tns:Podmiot1.tns:IdentyfikatorPodmiotu": ["etd:NIP", "etd:PelnaNazwa", "etd:REGON"],
    "tns:Podmiot1.tns:AdresPodmiotu": [f"etd:{tag}" for tag in ADDRESS_TAGS],
    "tns:NumerRachunku": ["tns:NumerRachunku"],
    "tns:Salda": ["tns:SaldoPoczatkowe", "tns:SaldoKoncowe"],
    "tns:WyciagCtrl": ["tns:LiczbaWierszy", "tns:SumaObciazen", "tns:SumaUznan"],
}


def read_document_values(documents: DataFrame) -> DataFrame:
    """One row per ``(statement_no, xml)`` document with the text of each element outside its line items.

    Columns are named by element, without prefix; a missing element gives NULL.
    The filing purpose and the creation time, which say nothing of the statement, are left out.
    """
    fields: dict[str, dict[str, str]] = {}
    for path, names in VALUE_ELEMENTS.items():
        outer, *inner = path.split(".")
        own = "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">"
        fields.setdefault(outer, {})[inner[0] if inner else ""] = own
    layout = ", ".join(f"`{outer}` " + (parts[""] if "" in parts else
                                        "struct<" + ", ".join(f"`{n}`: {own}" for n, own in parts.items()) + ">")
                       for outer, parts in fields.items())
    parsed = documents.select(STMT, F.from_xml("xml", layout, XML_READ_OPTIONS).alias("doc"))
    quoted = lambda path: ".".join(f"`{part}`" for part in path.split("."))
    return parsed.select(STMT, *[F.col(f"doc.{quoted(path)}.`{name}`").alias(name.split(":")[1])
                                 for path, names in VALUE_ELEMENTS.items() for name in names])

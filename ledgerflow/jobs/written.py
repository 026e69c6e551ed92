"""Jobs that write: each writes under a new folder of the shared checkpoint location.

Each job reads the feed tables of ``folder``, performs its writes (store,
logs, quarantine, dimensions, documents) and returns what it wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audits, verdicts
from ledgerflow.operators.acceptance import Acceptance, rejected_statements
from ledgerflow.operators.context import Reporting
from ledgerflow.plans import documents as doc_sinks
from ledgerflow.plans import loads, logs
from ledgerflow.plans.requests import report_rows
from ledgerflow.plans.requests import serve_report_requests as serve
from ledgerflow.plans.store import StatementStore
from ledgerflow.plans.totals import AccountTotals
from ledgerflow.plans.withdrawals import withdraw
from ledgerflow.session import new_work_dir
from ledgerflow.sources.staging import stage_feeds as stage_batch
from ledgerflow.sources.staging import staged_counts
from ledgerflow.sources.tables import Feed, read_feed

STORE_COLUMNS = ["statement_no", "delivery_id", "account_no", "currency", "created_date", "period_from",
                 "period_to", "opening_balance", "closing_balance"]


def load_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load clean statements into a new store; return their committed headers."""
    root = new_work_dir(spark, "store")
    return loads.load_statements(spark, read_feed(spark, folder), root).select(*STORE_COLUMNS)


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_with_quarantine(spark, read_feed(spark, folder), new_work_dir(spark, "store"))


def quarantined_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows of rejected statements to a new quarantine table; return these statements with the reasons."""
    feed = read_feed(spark, folder)
    acc = Acceptance(feed)
    loads.write_quarantine(StatementStore(spark, new_work_dir(spark, "quarantine")), acc)
    return rejected_statements(acc)


def all_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of every rule, appended to a new error log; returns the logged flags."""
    feed = read_feed(spark, folder)
    store = StatementStore(spark, new_work_dir(spark, "log"))
    rf = verdicts.RuleFlags(feed)
    every = verdicts.all_violations(feed, rule_flags=rf)
    store.write_log(logs.error_log(every), logs.error_details(every, rf), feed.deliveries)
    return every


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    store = loads.log_blocking_failures(spark, read_feed(spark, folder), new_work_dir(spark, "log"))
    return store.error_log().select("run_id", "rule_id", "message", "logged_at", "user_name", "host_name")


def error_details(spark: SparkSession, folder: str) -> DataFrame:
    store = loads.log_blocking_failures(spark, read_feed(spark, folder), new_work_dir(spark, "log"))
    return store.error_details().select("run_id", "rule_id", "statement_no", "detail")


def stage_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw rows (replacing staging) and count what was staged per delivery."""
    feed = read_feed(spark, folder)
    headers, lines = stage_batch(feed.headers, feed.lines, new_work_dir(spark, "staging"))
    return staged_counts(feed.deliveries, headers, lines)


def load_entities(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_entities(spark, read_feed(spark, folder), new_work_dir(spark, "dimensions"))


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_currencies(spark, read_feed(spark, folder), new_work_dir(spark, "dimensions"))


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_accounts(spark, read_feed(spark, folder), new_work_dir(spark, "dimensions"))


def write_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Render every store statement's document and write the ``(statement_no, xml)`` table."""
    r = Reporting(read_feed(spark, folder))
    return doc_sinks.write_documents(r.documents(), new_work_dir(spark, "documents"))


def read_filed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents, then read their line items back from the written table."""
    from ledgerflow.operators.documents import read_filed_documents as parse
    return parse(write_documents(spark, folder))


def export_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """One XML file per statement asked for as XML by a report request; read back."""
    feed = read_feed(spark, folder)
    r = Reporting(feed)
    answers, outputs = serve(feed.requests, r)
    chosen = answers.where((F.col("output") == "xml") & F.col("found")).select("statement_no").distinct()
    docs = outputs["xml"].join(chosen, "statement_no", "left_semi")
    return doc_sinks.export_document_files(docs, new_work_dir(spark, "export"))


def export_documents_in_pieces(spark: SparkSession, folder: str, block_lines: int = 1000) -> DataFrame:
    """Every store statement's document as files of at most ``block_lines`` line items; read back."""
    pieces = Reporting(read_feed(spark, folder)).document_pieces(block_lines)
    return doc_sinks.export_document_pieces(pieces, new_work_dir(spark, "pieces"), block_lines)


def serve_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the headers, details and documents that were asked for; return an answer per request."""
    feed = read_feed(spark, folder)
    answers, outputs = serve(feed.requests, Reporting(feed))
    root = new_work_dir(spark, "requests")
    for name, rows in outputs.items():
        rows.write.parquet(f"{root}/{name}")
    return answers


def report_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean statements, then deliver the requested reports from the written store alone."""
    feed = read_feed(spark, folder)
    root = new_work_dir(spark, "store")
    loads.load_statements(spark, feed, root)
    _, outputs = serve(feed.requests, Reporting(feed, store=StatementStore(spark, root).read()))
    return report_rows(outputs)


def replaced_deliveries(feed: Feed) -> DataFrame:
    """Deliveries that were the first to bring a statement which another one brought again."""
    audit = audits.redelivery_audit(feed.headers, feed.lines, feed.deliveries)
    return audit.select(F.col("first_delivery_id").alias("delivery_id")).distinct()


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean statements, then withdraw the deliveries that a later one replaces; return what changed.

    The store is copied afterwards, so that no file of the copy holds a withdrawn row.
    """
    feed, root = read_feed(spark, folder), new_work_dir(spark, "store")
    flags = verdicts.RuleFlags(feed)
    loads.load_statements(spark, feed, root, rule_flags=flags)
    changes = withdraw(spark, feed, root, replaced_deliveries(feed), rule_flags=flags)
    StatementStore(spark, root).copied(new_work_dir(spark, "store"))
    return changes


def account_totals_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries month by month, withdraw the replaced ones, and follow the accounts' totals from run to run."""
    feed, root = read_feed(spark, folder), new_work_dir(spark, "store")
    flags = verdicts.RuleFlags(feed)
    totals = AccountTotals(StatementStore(spark, root), new_work_dir(spark, "totals"))
    loads.load_statements(spark, feed, root, rule_flags=flags, turn=F.date_format("arrived_at", "yyyy-MM"))
    totals.update(each=True)
    withdraw(spark, feed, root, replaced_deliveries(feed), rule_flags=flags)
    totals.update()
    return totals.history().withColumnRenamed("update_no", "run")

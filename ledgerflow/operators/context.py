"""One place that wires the store, the dimensions and the report sections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerflow.operators import documents, reports, sections, yearly
from ledgerflow.operators.acceptance import Acceptance, Store
from ledgerflow.operators.dimensions import load_accounts, load_entities
from ledgerflow.operators.typing import type_lines
from ledgerflow.schemas import DEFAULT_AS_OF, DEFAULT_GENERATED_AT, ETD_URI, FILING_PURPOSE, TNS_URI
from ledgerflow.sources.tables import Feed


class Reporting:
    """Reports over a store; by default the store accepted from ``feed``.

    Pass ``store`` to report on statements read from a written store instead.
    """

    def __init__(self, feed: Feed, as_of: str = DEFAULT_AS_OF, store: Store | None = None,
                 generated_at: str = DEFAULT_GENERATED_AT, tns_uri: str = TNS_URI, etd_uri: str = ETD_URI):
        self.feed = feed
        self.as_of = as_of
        self._store = store
        self.generated_at = generated_at
        self.tns_uri = tns_uri
        self.etd_uri = etd_uri

    @cached_property
    def acceptance(self) -> Acceptance:
        return Acceptance(self.feed, self.as_of)

    @cached_property
    def store(self) -> Store:
        return self._store or self.acceptance.store()

    @cached_property
    def accounts(self) -> DataFrame:
        return self.acceptance.flags.accounts if self._store is None else load_accounts(
            self.feed.accounts, self.entities)

    @cached_property
    def entities(self) -> DataFrame:
        return self.acceptance.flags.entities if self._store is None else load_entities(self.feed.entities)

    @cached_property
    def enriched(self) -> DataFrame:
        return reports.statements_with_entity(self.store.statements, self.accounts, self.entities)

    @cached_property
    def totals(self) -> DataFrame:
        if self.store.totals is not None:
            return self.store.totals
        return reports.control_totals(self.store.statements, self.store.lines)

    @cached_property
    def lines(self) -> DataFrame:
        """Typed lines that hold those of all enriched statements; one join finds them."""
        return type_lines(self.feed.lines) if self._store is None else self.store.lines

    @cached_property
    def reportable(self) -> DataFrame:
        return reports.reportable_lines(self.lines, self.enriched)

    def headers_view(self) -> DataFrame:
        return reports.headers_view(self.enriched, self.totals)

    def details_view(self) -> DataFrame:
        return reports.details_view(self.reportable)

    def line_items(self) -> DataFrame:
        return sections.line_items_section(self.reportable)

    def control_block(self) -> DataFrame:
        return sections.control_block_section(self.enriched, self.totals)

    def document_heads(self, purpose: str = FILING_PURPOSE) -> DataFrame:
        return documents.document_heads(self.enriched, self.generated_at, self.tns_uri, self.etd_uri, purpose)

    def documents(self, purpose: str = FILING_PURPOSE) -> DataFrame:
        return documents.render_documents(self.document_heads(purpose), sections.line_item_rows(self.reportable),
                                          self.control_block())

    def document_pieces(self, block_lines: int = 1000) -> DataFrame:
        """The documents cut into ordered pieces, for statements too large for one value."""
        return documents.document_pieces(self.document_heads(), sections.line_item_rows(self.reportable),
                                         self.control_block(), block_lines)

    def account_year_documents(self) -> DataFrame:
        """One document per account, currency and year over all its statements."""
        placed = yearly.placed_statements(self.enriched, self.totals)
        years = yearly.account_years(placed)
        heads = documents.document_heads(years, self.generated_at, self.tns_uri, self.etd_uri)
        items = sections.line_item_rows(yearly.renumbered_lines(self.lines, placed))
        control = sections.control_block_section(years, years.select("statement_no", *yearly.TOTALS))
        return (years.select("statement_no", *yearly.YEAR, "statements")
                .join(documents.render_documents(heads, items, control), "statement_no").drop("statement_no"))

import os
import xml.etree.ElementTree as ET

import pytest

from ledgerflow.operators.context import Reporting
from tests.builders import feed, mill_feed


def _joined(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["statement_no"], r["piece"])):
        out[r["statement_no"]] = out.get(r["statement_no"], "") + r["text"]
    return out


def test_blocks_need_a_line(spark):
    with pytest.raises(ValueError):
        Reporting(mill_feed(spark), as_of="2024-06-01").document_pieces(0)


def test_pieces_of_a_store_join_to_its_documents(spark, data_dir):
    from ledgerflow.jobs.computed import render_documents
    from ledgerflow.jobs.written import export_documents_in_pieces
    folder = os.path.join(data_dir, "sf0.001")
    pieces = export_documents_in_pieces(spark, folder, 50).collect()
    assert _joined(pieces) == {d["statement_no"]: d["xml"] for d in render_documents(spark, folder).collect()}
    assert max(p["piece"] for p in pieces) > 2

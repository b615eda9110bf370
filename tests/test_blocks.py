"""Building-block queries against reference SQL, and the writers' read-backs."""

import glob
import os

import pytest

from millrace.jobs import FLOW_LINE
from millrace.plans import access, blocks, traffic
from millrace.sources.files import read_whole_files
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (blocks.traffic_log_lines, blocks.TRAFFIC_LOG_LINES_SQL),
    (blocks.typed_traffic_log, blocks.TYPED_TRAFFIC_LOG_SQL),
    (blocks.typed_order_lines, blocks.TYPED_ORDER_LINES_SQL),
    (blocks.typed_product_lines, blocks.TYPED_PRODUCT_LINES_SQL),
    (blocks.shop_file_sides, blocks.SHOP_FILE_SIDES_SQL),
    (blocks.order_max_lines, blocks.ORDER_MAX_LINES_SQL),
    (blocks.traffic_report_lines, blocks.TRAFFIC_REPORT_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_block_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(rows_of(query(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_keyed_outputs_hold_one_folder_per_country(spark, mid_dir):
    outputs = blocks.country_outputs(spark, mid_dir).collect()
    counts = {r.country: r["count"] for r in access.country_counts(spark, mid_dir).collect()}
    assert sorted(r.line for r in outputs) == sorted(f"{c}\t{n}" for c, n in counts.items())
    assert len({r.output for r in outputs}) == len(counts)


def test_rerun_drops_the_vanished_country(spark, mid_dir):
    counts = {r.country: r["count"] for r in access.country_counts(spark, mid_dir).collect()}
    largest = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    lines = [r.line for r in blocks.rerun_country_outputs(spark, mid_dir).collect()]
    assert len(lines) == len(counts) - 1
    assert all(not line.startswith(largest + "\t") for line in lines)


def test_shard_outputs_hold_the_routed_totals(spark, mid_dir):
    expected = {(f"shard={r.shard}", FLOW_LINE % (r.phone, r.up_flow, r.down_flow, r.total_flow))
                for r in traffic.traffic_totals_by_province(spark, mid_dir).collect()}
    assert {(r.output, r.line) for r in blocks.province_shard_outputs(spark, mid_dir).collect()} == expected


def test_whole_files_keep_exact_bytes_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "deeper"))
    # Made-up file contents for the test: text, raw non-UTF-8 bytes and nothing.
    contents = {"a.txt": b"one\ntwo\n", "deeper/b.bin": bytes(range(256)) * 3, "deeper/empty.txt": b"",
                "deeper/100% é +/also empty": b"", "nothing": b""}
    os.makedirs(os.path.join(root, "deeper/100% é +"))
    for name, data in contents.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    with open(os.path.join(root, "_hidden.txt"), "wb") as f:
        f.write(b"skipped")
    got = {os.path.relpath(r.path.removeprefix("file:"), root): bytes(r.content)
           for r in read_whole_files(spark, root).collect()}
    assert got == contents
    pattern = [os.path.basename(r.path) for r in read_whole_files(spark, f"{root}/*[gt]").collect()]
    assert sorted(pattern) == ["a.txt", "nothing"]

"""End-to-end jobs on small hand-made inputs with hand-derived results."""

from __future__ import annotations

import glob
import os

import pytest

from millrace import cli, jobs


def write(path: str, text: str | bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8") if isinstance(text, str) else text)
    return path


def lines_under(folder: str) -> list[str]:
    """Lines of the visible part files below ``folder``, in file-name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def key_folders(output: str) -> dict[str, list[str]]:
    return {os.path.basename(d): lines_under(d)
            for d in sorted(glob.glob(os.path.join(output, "*=*")))}


ACCESS = "192.0.2.1 FR\n192.0.2.1   FR extra\n\t192.0.2.2\tJP\n"

TRAFFIC = ("13700000001 10 20\n13800000002 2147483647 1\n13800000002 3 4\n"
           "13300000003 0 0\n13500000004 7 8\n15000000005 -1 6\n")

ORDER_LINES = "A,p1,9.5\nA,p2,100.25\nB,p1,7\nB,p3,7\nC,p1,-3.5\nC,p2,-1.5\n"

SALES = "1\t20240105\tK1\t2\n2\t20240106\tK1\t5\n3\t20240107\tK2\t1\n4\t20240108\tK9\t4\n"
CATALOG = "K1\t绿茶 tin\t10\t4.5\nK2\tcup\t20\t3\nK2\tmug\t15\t2\nK3\tunsold\t30\t9\n"


def test_country_counts_writes_one_output_per_country(spark, scratch):
    src = write(f"{scratch}/in/access.log", ACCESS)
    out = f"{scratch}/out"
    jobs.country_counts_job(spark, os.path.dirname(src), out)
    assert key_folders(out) == {"country=FR": ["FR\t2"], "country=JP": ["JP\t1"]}


def test_rerun_replaces_output_and_drops_vanished_keys(spark, scratch):
    src = f"{scratch}/in/access.log"
    out = f"{scratch}/out"
    write(src, ACCESS)
    jobs.country_counts_job(spark, os.path.dirname(src), out)
    write(src, "192.0.2.1 FR\n")
    jobs.country_counts_job(spark, os.path.dirname(src), out)
    assert key_folders(out) == {"country=FR": ["FR\t1"]}


def test_country_occurrences_emits_one_line_per_input_line(spark, scratch):
    src = write(f"{scratch}/in/access.log", ACCESS)
    out = f"{scratch}/out"
    jobs.country_occurrences_job(spark, os.path.dirname(src), out)
    assert key_folders(out) == {"country=FR": ["FR\t1", "FR\t1"], "country=JP": ["JP\t1"]}


def test_odd_country_names_stay_inside_the_output(spark, scratch):
    src = write(f"{scratch}/in/access.log", "10.0.0.1 a/b\n10.0.0.2 ..\n10.0.0.3 007\n")
    out = f"{scratch}/out"
    jobs.country_counts_job(spark, os.path.dirname(src), out)
    got = sorted(line for lines in key_folders(out).values() for line in lines)
    assert got == ["..\t1", "007\t1", "a/b\t1"]
    assert len(key_folders(out)) == 3


def test_traffic_totals_report_is_sorted_and_64_bit(spark, scratch):
    src = write(f"{scratch}/in/flow.log", TRAFFIC)
    out = f"{scratch}/out"
    jobs.traffic_totals_job(spark, os.path.dirname(src), out)
    assert lines_under(out) == [
        "13300000003\tFlowBean{upFlow=0, downFlow=0, sumFlow=0}",
        "13500000004\tFlowBean{upFlow=7, downFlow=8, sumFlow=15}",
        "13700000001\tFlowBean{upFlow=10, downFlow=20, sumFlow=30}",
        "13800000002\tFlowBean{upFlow=2147483650, downFlow=5, sumFlow=2147483655}",
        "15000000005\tFlowBean{upFlow=-1, downFlow=6, sumFlow=5}",
    ]


def test_traffic_totals_by_province_routes_by_prefix(spark, scratch):
    src = write(f"{scratch}/in/flow.log", TRAFFIC + "13 1 1\n")
    out = f"{scratch}/out"
    jobs.traffic_totals_by_province_job(spark, os.path.dirname(src), out)
    shards = {k: [line.split("\t")[0] for line in v] for k, v in key_folders(out).items()}
    assert shards == {"shard=0": ["13700000001"], "shard=1": ["13300000003"],
                      "shard=2": ["13800000002"], "shard=3": ["13500000004"],
                      "shard=4": ["15000000005"]}
    rejected = spark.read.parquet(f"{out}/_quarantine").collect()
    assert [r.reason for r in rejected] == ["phone shorter than 3 characters"]


def test_string_keys_sort_as_text(spark, scratch):
    src = write(f"{scratch}/in/flow.log", "9 1 1\n10 1 1\n")
    out = f"{scratch}/out"
    jobs.traffic_totals_job(spark, os.path.dirname(src), out)
    assert [line.split("\t")[0] for line in lines_under(out)] == ["10", "9"]


def test_invalid_lines_go_to_quarantine(spark, scratch):
    src = write(f"{scratch}/in/flow.log", TRAFFIC + "\n13700000001 1.5 2\nN/A\n13700000001 2147483648 1\n")
    out = f"{scratch}/out"
    jobs.traffic_totals_job(spark, os.path.dirname(src), out)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/_quarantine").collect())
    assert reasons == ["blank line", "fewer than 3 fields", "up_flow is not a 32-bit integer",
                       "up_flow is not a 32-bit integer"]
    assert len(lines_under(out)) == 5


def test_order_max_amount_hash_shards(spark, scratch):
    src = write(f"{scratch}/in/orders.txt", ORDER_LINES)
    out = f"{scratch}/out"
    jobs.order_max_amount_job(spark, os.path.dirname(src), out)
    assert key_folders(out) == {
        "shard=0": ["OrderBean{itemId=A, amount=100.25}", "OrderBean{itemId=C, amount=-1.5}"],
        "shard=1": ["OrderBean{itemId=B, amount=7.0}"],
    }


def test_nan_is_the_largest_amount(spark, scratch):
    src = write(f"{scratch}/in/orders.txt", "A,p,1\nA,p,Infinity\nA,p,NaN\n A,p,2\n")
    out = f"{scratch}/out"
    rows = {r.order_id: r.amount for r in jobs.order_max_amount_job(
        spark, os.path.dirname(src), out).collect()}
    assert str(rows["A"]) == "nan" and rows[" A"] == 2.0


def test_enrich_orders_left_join_with_deterministic_duplicates(spark, scratch):
    write(f"{scratch}/in/order_1.txt", SALES)
    write(f"{scratch}/in/catalog.txt", CATALOG)
    out = f"{scratch}/out"
    jobs.enrich_orders_job(spark, f"{scratch}/in", out)
    assert lines_under(out) == [
        "InfoBean{orderId=1, dateString='20240105', pId='K1', amount=2, pName='绿茶 tin', "
        "categoryId=10, price=4.5, flag='0'}",
        "InfoBean{orderId=2, dateString='20240106', pId='K1', amount=5, pName='绿茶 tin', "
        "categoryId=10, price=4.5, flag='0'}",
        "InfoBean{orderId=3, dateString='20240107', pId='K2', amount=1, pName='mug', "
        "categoryId=15, price=2.0, flag='0'}",
        "InfoBean{orderId=4, dateString='20240108', pId='K9', amount=4, pName='null', "
        "categoryId=0, price=0.0, flag='0'}",
    ]


def test_space_separated_shop_folder_needs_the_whitespace_option(spark, scratch):
    write(f"{scratch}/in/order_1.txt", SALES.replace("\t", " "))
    write(f"{scratch}/in/Order.txt", CATALOG.replace("\t", " ", 1).replace("\t", " "))
    out = f"{scratch}/out"
    assert jobs.enrich_orders_job(spark, f"{scratch}/in", out).count() == 0
    enriched = jobs.enrich_orders_job(spark, f"{scratch}/in", out, delimiter="[ \t]+")
    assert enriched.count() == 4


def test_output_overlapping_input_is_refused(spark, scratch):
    src = write(f"{scratch}/in/flow.log", TRAFFIC)
    with pytest.raises(ValueError):
        jobs.traffic_totals_job(spark, f"{scratch}/in", f"{scratch}/in")
    with pytest.raises(ValueError):
        jobs.traffic_totals_job(spark, f"{scratch}/in", f"{scratch}/in/out")
    with open(src, encoding="utf-8") as f:
        assert f.read() == TRAFFIC


def test_cli_exit_status_for_wrong_argument_count():
    assert cli.main(["traffic_totals", "only-one"]) == 2
    assert cli.main(["no_such_job", "a", "b"]) == 2


def test_report_split_over_files_keeps_the_order(spark, scratch):
    src = write(f"{scratch}/in/flow.log", TRAFFIC)
    out = f"{scratch}/out"
    jobs.traffic_totals_job(spark, os.path.dirname(src), out, num_files=3)
    phones = [line.split("\t")[0] for line in lines_under(out)]
    assert phones == sorted(phones) and len(phones) == 5

"""Run a streaming job: ``python -m millrace.streaming <job> <landing> <table> <checkpoint>``.

Without ``--once`` the job keeps running, starting a micro-batch every
``--every`` (default "1 minute") while files land; with ``--once`` it
processes what has landed and stops. Exit status 0 on success, 1 on failure,
2 on wrong arguments.
"""

from __future__ import annotations

import sys

from millrace.streaming import jobs

STREAMS = {
    "traffic_totals": jobs.stream_traffic_totals,
    "hourly_traffic_watermark": jobs.stream_hourly_traffic_watermark,
    "country_counts": jobs.stream_country_counts,
    "order_max_amount": jobs.stream_order_max_amount,
    "enrich_orders": jobs.stream_enrich_orders,
    "phone_sessions": jobs.stream_phone_sessions,
    "flow_quarantine": jobs.stream_flow_quarantine,
}

USAGE = ("usage: python -m millrace.streaming <job> <landing_dir> <table_dir> <checkpoint_dir> "
         "[--once] [--every INTERVAL]\njobs: " + ", ".join(STREAMS))


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    once = "--once" in args
    every = "1 minute"
    if "--every" in args:
        i = args.index("--every")
        if i + 1 >= len(args):
            print(USAGE, file=sys.stderr)
            return 2
        every = args[i + 1]
        del args[i:i + 2]
    args = [a for a in args if a != "--once"]
    if len(args) != 4 or args[0] not in STREAMS:
        print(USAGE, file=sys.stderr)
        return 2
    job, landing, table, checkpoint = args
    try:
        from millrace.session import build_session

        spark = build_session(f"millrace-stream-{job}")
        if once:
            STREAMS[job](spark, landing, table, checkpoint, available_now=True)
        else:
            stream = jobs.landed_lines(spark, landing)
            query = _start_continuous(job, stream, table, checkpoint, every)
            query.awaitTermination()
    except Exception as error:
        print(f"{job} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _start_continuous(job: str, stream, table: str, checkpoint: str, every: str):
    starter = STREAMS[job]
    return starter(stream.sparkSession, None, table, checkpoint, available_now=False,
                   processing_time=every, stream=stream)


if __name__ == "__main__":
    sys.exit(main())

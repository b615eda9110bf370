"""Command line: ``python -m millrace.cli <job> <input> <output> [options]``.

Exit status 0 on success, 1 when the job fails and 2 on a wrong number of
arguments or an unknown job.
"""

from __future__ import annotations

import sys

USAGE = """usage: python -m millrace.cli <job> <input> <output> [--master URL]
                                  [--delimiter REGEX] [--archive-format parquet|sequence]
                                  [--files N]
jobs: country_counts, country_occurrences, traffic_totals, traffic_totals_by_province,
      order_max_amount, compact_small_files, compact_to_sized_archives, enrich_orders"""


def _options(args: list[str]) -> tuple[list[str], dict[str, str]] | None:
    positional, options = [], {}
    i = 0
    while i < len(args):
        if args[i].startswith("--"):
            if i + 1 >= len(args):
                return None
            options[args[i][2:]] = args[i + 1]
            i += 2
        else:
            positional.append(args[i])
            i += 1
    return positional, options


def main(argv: list[str] | None = None) -> int:
    from millrace.jobs import JOBS

    parsed = _options(list(sys.argv[1:] if argv is None else argv))
    if parsed is None or len(parsed[0]) != 3 or parsed[0][0] not in JOBS:
        print(USAGE, file=sys.stderr)
        return 2
    (job, input_path, output_path), options = parsed
    try:
        from millrace.session import build_session

        spark = build_session(f"millrace-{job}", options.get("master"))
        kwargs = {}
        if job == "enrich_orders" and "delimiter" in options:
            kwargs["delimiter"] = options["delimiter"]
        if job == "compact_small_files" and "archive-format" in options:
            kwargs["fmt"] = options["archive-format"]
        if job in ("traffic_totals", "enrich_orders", "compact_small_files") and "files" in options:
            kwargs["num_files"] = int(options["files"])
        JOBS[job](spark, input_path, output_path, **kwargs)
    except Exception as error:
        print(f"{job} failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

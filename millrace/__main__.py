"""Command line entry points, for ``spark-submit`` or ``python -m millrace``.

    python -m millrace ingest-access-log SOURCE OUTPUT
    python -m millrace ingest-weather SOURCE OUTPUT
    python -m millrace word-count SOURCE OUTPUT
    python -m millrace inverted-index SOURCE OUTPUT
    python -m millrace report MODULE.JOB DATA_DIR OUTPUT

``report`` runs any job taking ``(spark, data_dir)`` (e.g. ``weblogs.top_paths``)
and writes its result as Parquet to OUTPUT.
"""

from __future__ import annotations

import argparse
import importlib
import json

from millrace.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest-access-log", "ingest-weather", "word-count", "inverted-index"):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("output")
    rep = sub.add_parser("report")
    rep.add_argument("job", help="module.function inside millrace.plans or millrace.streaming")
    rep.add_argument("data_dir")
    rep.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"millrace {args.command}")
    if args.command == "ingest-access-log":
        from millrace.plans.weblogs import ingest_access_log

        print(json.dumps(ingest_access_log(spark, args.source, args.output)))
    elif args.command == "ingest-weather":
        from millrace.plans.weather import ingest_weather

        print(json.dumps(ingest_weather(spark, args.source, args.output)))
    elif args.command == "word-count":
        from millrace.plans.corpus import run_word_count

        run_word_count(spark, args.source, args.output)
    elif args.command == "inverted-index":
        from millrace.plans.corpus import run_inverted_index

        run_inverted_index(spark, args.source, args.output)
    else:
        module_name, func_name = args.job.rsplit(".", 1)
        for package in ("millrace.plans", "millrace.streaming"):
            try:
                module = importlib.import_module(f"{package}.{module_name}")
                break
            except ModuleNotFoundError:
                continue
        else:
            raise SystemExit(f"unknown module {module_name}")
        getattr(module, func_name)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

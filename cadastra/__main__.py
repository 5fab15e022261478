"""Command line: ``python -m cadastra <job> --payload '<json>' [options]``.

Jobs:

* ``run``      register raw inputs, profile raw, clean and publish, profile
               processed (``--raw empresas=PATH --raw socios=PATH``)
* ``profile``  profile one zone (``--zone raw|processed``)
* ``publish``  clean and publish the payload's tables
* ``register`` discover the raw tables under ``<root>/raw`` and register them
* ``ingest``   load delivered file lines (``--lines PATH``) into raw folders

With ``--root``, ``register``, ``profile`` and ``publish`` run as applications
of their own: each finds the earlier ones' tables by the files under the root,
so no catalog has to outlive them.  Chain them with ``&&``, and a failed one
stops those after it.

The payload holds the registry's configuration (see
``cadastra.registry.default_payload``); fields missing from it take the
defaults.  Locations are folders every executor can reach.
"""

from __future__ import annotations

import argparse
import json
import sys

from cadastra.registry import default_payload
from cadastra.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m cadastra")
    p.add_argument("job", choices=["run", "register", "profile", "publish", "ingest"])
    p.add_argument("--payload", default="{}", help="JSON job configuration")
    p.add_argument("--raw", action="append", default=[], help="TABLE=PATH of a raw input (run)")
    p.add_argument("--zone", choices=["raw", "processed"], default="raw")
    p.add_argument("--root", help="storage root of separate applications; holds raw, processed and history")
    p.add_argument("--processed-root")
    p.add_argument("--history-root")
    p.add_argument("--run-id")
    p.add_argument("--run-ts", help="run clock, e.g. '2026-03-07 02:10:00' (session time zone)")
    p.add_argument("--lines", help="folder of delivered file lines (ingest)")
    p.add_argument("--out", help="output root (ingest)")
    p.add_argument("--checkpoint-dir", help="shared checkpoint folder, if the cluster sets none")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    payload = {**default_payload(), **json.loads(args.payload)}
    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    from cadastra.plans import jobs

    if args.root:
        args.processed_root = args.processed_root or f"{args.root}/processed"
        args.history_root = args.history_root or f"{args.root}/history"
        jobs.attach_raw_zone(spark, payload, args.root)
        jobs.attach_processed_zone(spark, payload, args.root)
    if args.job == "register":
        jobs.register_raw_zone(spark, payload, args.root, args.run_id, args.run_ts).show(100, truncate=False)
    elif args.job == "run":
        raw_paths = dict(item.split("=", 1) for item in args.raw)
        records = jobs.run_registry(
            spark, payload, raw_paths, args.processed_root, args.history_root, args.run_id, args.run_ts
        )
        records.show(100, truncate=False)
    elif args.job == "profile":
        jobs.profile_zone(spark, payload, args.zone, args.history_root, args.run_id, args.run_ts).show(
            100, truncate=False
        )
    elif args.job == "publish":
        # A rerun of an application replaces its load date instead of doubling it.
        jobs.transform_publish(spark, payload, args.processed_root, args.run_ts, mode="replace_partitions" if args.root else "append")
    else:
        from cadastra.sources.delivered import load_delivered_lines

        lines = spark.read.parquet(args.lines)
        accepted = load_delivered_lines(lines, f"{args.out}/raw", f"{args.out}/quarantine", f"{args.out}/loaded_files")
        print(f"accepted lines: {accepted.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

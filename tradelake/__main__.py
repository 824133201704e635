"""Command-line entry point, one command per layer and per batch job.

    python -m tradelake bronze --kafka-servers b1:9092 --topic trades.raw --root s3a://lake/trades
    python -m tradelake silver --root s3a://lake/trades
    python -m tradelake gold   --root s3a://lake/trades --bigquery-table project.dataset.trades
    python -m tradelake layers --topic-path s3a://lake/trades-archive --root s3a://lake/trades \\
        --parquet-target s3a://lake/trades/gold/table --trigger available_now
    python -m tradelake rebuild-silver --root s3a://lake/trades --out s3a://lake/trades/silver-v2
    python -m tradelake backfill-gold --root s3a://lake/trades --parquet-target s3a://lake/gold
    python -m tradelake compact-silver --root s3a://lake/trades --out s3a://lake/trades/silver-c
    python -m tradelake bars   --root s3a://lake/trades --parquet-target s3a://lake/trades/bars
    python -m tradelake feed --root s3a://lake/feed --kafka-servers b1:9092 --topic trades.raw \\
        --domains s3a://lake/ref/domain_values.parquet --rows-per-second 5000 --seed 7

On a cluster, ship the package (``pip install .`` on the nodes, or a zip
passed with ``--py-files``) and run ``spark-submit tradelake/__main__.py
<command> ...``. Streaming commands run until stopped, or until the input
is drained with ``--trigger available_now``. Layer folders sit under
``--root`` (see ``LayerPaths``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tradelake.session import build_session
from tradelake.sinks.layers import BOUNDED_TRIGGERS, DEFAULT_TRIGGER
from tradelake.sinks.tables import (
    Target,
    bigquery_target,
    catalog_target,
    jdbc_target,
    parquet_target,
)
from tradelake.sources.topic import FileTopic, KafkaTopic


def _options(pairs: Sequence[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        k, sep, v = pair.partition("=")
        if not sep:
            raise SystemExit(f"expected key=value, got {pair!r}")
        out[k] = v
    return out


def _topic(args) -> KafkaTopic | FileTopic:
    if args.kafka_servers:
        return KafkaTopic(args.kafka_servers, args.topic, _options(args.source_option))
    if args.topic_path:
        return FileTopic(args.topic_path, _options(args.source_option))
    raise SystemExit("give --kafka-servers and --topic, or --topic-path")


def _target(args) -> Target:
    extra = _options(args.target_option)
    if args.bigquery_table:
        return bigquery_target(args.bigquery_table, **extra)
    if args.jdbc_url:
        return jdbc_target(args.jdbc_url, args.jdbc_table, **extra)
    if args.parquet_target:
        return parquet_target(args.parquet_target, replay_safe=not args.plain_append)
    if args.table:
        return catalog_target(args.table, replay_safe=not args.plain_append)
    raise SystemExit("give --bigquery-table, --jdbc-url with --jdbc-table, --table or --parquet-target")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradelake", description=__doc__.split("\n\n")[0])
    p.add_argument("command", choices=["bronze", "silver", "gold", "layers", "rebuild-silver",
                                       "backfill-gold", "compact-silver", "bars", "feed"])
    p.add_argument("--root", required=True, help="folder holding the layers and checkpoints")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="trades")
    p.add_argument("--topic-path", help="a directory of Parquet topic records")
    p.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    p.add_argument("--source-option", action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--layer-option", action="append", default=[], metavar="KEY=VALUE",
                   help="for layers: how silver and gold read, e.g. maxFilesPerTrigger=100")
    p.add_argument("--time-mode", default="epoch_or_text", choices=["epoch_or_text", "native"])
    p.add_argument("--trigger", default=DEFAULT_TRIGGER,
                   help="an interval such as '30 seconds', 'available_now' or 'once'")
    p.add_argument("--bigquery-table")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table")
    p.add_argument("--parquet-target")
    p.add_argument("--plain-append", action="store_true",
                   help="append batches to files or tables without replay protection")
    p.add_argument("--target-option", action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--out", help="new folder for rebuild-silver and compact-silver")
    p.add_argument("--table", help="a catalog table as the target")
    p.add_argument("--domains", help="Parquet value lists (list_name, position, value) for feed")
    p.add_argument("--rows-per-second", type=int, default=1000, help="tick rate for feed")
    p.add_argument("--seed", type=int, default=42, help="seed of the stand-in trades for feed")
    return p


def main(argv: Sequence[str] | None = None) -> None:
    from tradelake.plans.batch import backfill_gold, compact_layer, rebuild_silver
    from tradelake.schemas import SILVER
    from tradelake.streaming.bars import start_bars
    from tradelake.streaming.layers import (
        LayerPaths,
        run_layers,
        start_bronze,
        start_gold,
        start_silver,
    )

    args = parser().parse_args(argv)
    spark = build_session(f"tradelake-{args.command}")
    paths = LayerPaths(args.root)
    trigger = args.trigger
    if args.command == "bronze":
        start_bronze(spark, _topic(args), paths.bronze, paths.bronze_checkpoint,
                     starting_offsets=args.starting_offsets, trigger=trigger).awaitTermination()
    elif args.command == "silver":
        start_silver(spark, paths.bronze, paths.silver, paths.silver_checkpoint,
                     time_mode=args.time_mode, trigger=trigger,
                     **_options(args.source_option)).awaitTermination()
    elif args.command == "gold":
        gold_trigger = None if trigger == DEFAULT_TRIGGER else trigger
        start_gold(spark, paths.silver, _target(args), paths.gold_checkpoint,
                   trigger=gold_trigger, **_options(args.source_option)).awaitTermination()
    elif args.command == "layers":
        queries = run_layers(spark, _topic(args), paths, _target(args),
                             starting_offsets=args.starting_offsets, time_mode=args.time_mode,
                             trigger=trigger, **_options(args.layer_option))
        if trigger not in BOUNDED_TRIGGERS:
            try:
                spark.streams.awaitAnyTermination()  # raises the first layer's failure
            finally:
                for q in queries:
                    q.stop()
    elif args.command == "rebuild-silver":
        if not args.out:
            raise SystemExit("rebuild-silver needs --out, a new folder")
        rebuild_silver(spark, paths.bronze, args.out, time_mode=args.time_mode)
    elif args.command == "compact-silver":
        if not args.out:
            raise SystemExit("compact-silver needs --out, a new folder")
        compact_layer(spark, paths.silver, args.out, SILVER)
    elif args.command == "bars":
        start_bars(spark, paths.bronze, _target(args), f"{args.root.rstrip('/')}/bars/checkpoint",
                   trigger=trigger, **_options(args.source_option)).awaitTermination()
    elif args.command == "backfill-gold":
        backfill_gold(spark, paths.bronze, _target(args), time_mode=args.time_mode)
    else:
        from pyspark.sql import functions as F

        from tradelake.streaming.feed import start_feed

        if not args.domains:
            raise SystemExit("feed needs --domains, the value lists of the stand-in trades")
        ticks = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", args.rows_per_second)
            .load()
            .select(F.col("value").alias("seq"), F.col("timestamp").alias("tick_time"))
        )
        start_feed(ticks, spark.read.parquet(args.domains), _topic(args),
                   f"{args.root.rstrip('/')}/feed/checkpoint", seed=args.seed,
                   trigger=trigger).awaitTermination()


if __name__ == "__main__":
    main()

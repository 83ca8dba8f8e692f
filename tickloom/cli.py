"""The command line: compute features, fill a store, train and apply models, and run streams."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import SparkSession

from tickloom.catalog import FeatureSpec, parse_feature
from tickloom.functions.clock import EXCHANGE_ZONE
from tickloom.functions.orders import LISTING_VENUE, TICK_SIZE
from tickloom.learning.models import Model
from tickloom.learning.stored_datasets import BatchSchedule, StoredDataset
from tickloom.learning.training import Schedule
from tickloom.operators.backfill import add_features, backfill, refresh_late_days
from tickloom.operators.calendar import DATE_PRESETS, PRESET_START
from tickloom.operators.features import feature_table
from tickloom.operators.layouts import feature_vectors
from tickloom.plans.registry import JOBS, summary
from tickloom.runtime import create_session_builder
from tickloom.sessions import SESSION_PRESETS, UNIT_SECONDS, TradingSession
from tickloom.sources.compaction import compact, copy_store
from tickloom.sources.feature_store import FeatureStore, MissingDaysError
from tickloom.sources.files import write_clustered
from tickloom.sources.schemas import SCHEMAS, TICK_TABLES
from tickloom.sources.tables import Ticks
from tickloom.streaming import features, monitors
from tickloom.streaming.ingest import TickIngest
from tickloom.streaming.jobs import read_file_stream

Options = argparse.Namespace

# Each streaming job, and the feeds it reads.
STREAMS = {
    **{
        f"ingest_{feed}": (partial(TickIngest, feed=feed), [feed])
        for feed in TICK_TABLES
    },
    "trade_features": (features.TradeFeatureStream, ["trades"]),
    "book_features": (features.BookFeatureStream, ["quotes"]),
    "order_flow": (features.OrderFlowStream, ["order_events"]),
    "near_touch": (features.NearTouchStream, ["quotes", "order_events"]),
    "latest_quote": (monitors.LatestQuoteStream, ["quotes"]),
    "sliding_vwap": (monitors.SlidingVwapStream, ["trades"]),
    "order_bursts": (monitors.OrderBurstStream, ["order_events"]),
}


def _build_trading_session(options: Options) -> TradingSession:
    start, end = options.hours or SESSION_PRESETS[options.session]
    return TradingSession(
        start, end, options.unit, options.zone, options.displace_open, options.step
    )


def _build_feature_spec(options: Options) -> FeatureSpec:
    return FeatureSpec(options.venue, options.tick_size)


def _load_ticks(spark: SparkSession, options: Options) -> Ticks:
    if options.tables:
        return Ticks.from_catalog(spark, options.tables)
    return Ticks.from_folder(spark, options.data)


def _open_feature_store(spark: SparkSession, options: Options) -> FeatureStore:
    store = FeatureStore(spark, options.store, _build_feature_spec(options))
    return store.widened() if getattr(options, "with_added", False) else store


def _get_schedule_overrides(options: Options, schedule: type) -> dict[str, float]:
    """The fields of a kind of schedule that the command line sets."""
    values = {field.name: getattr(options, field.name) for field in fields(schedule)}
    return {name: value for name, value in values.items() if value is not None}


def _features(spark: SparkSession, options: Options) -> None:
    """Write the feature table of every symbol-day with a tick."""
    ticks = _load_ticks(spark, options).select(options.symbols, options.dates)
    write_clustered(
        feature_table(
            ticks, _build_trading_session(options), _build_feature_spec(options)
        ),
        options.output,
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Add the missing days of a dataset to a feature store."""
    written = backfill(
        _open_feature_store(spark, options),
        _load_ticks(spark, options),
        options.dataset,
        symbols=options.symbols,
        dates=options.dates,
        preset=options.span,
        start=options.start,
        session=_build_trading_session(options),
        overwrite=options.overwrite,
        redefine=options.redefine,
    )
    print(f"symbol-days written: {written}")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Recompute the stored days whose ticks came late."""
    store = _open_feature_store(spark, options)
    ticks = _load_ticks(spark, options)
    written = refresh_late_days(
        store, ticks, [_build_trading_session(options)], options.loaded_since
    )
    print(f"symbol-days written: {written}")


def _widen(spark: SparkSession, options: Options) -> None:
    """Add features to every stored day of a session."""
    store = _open_feature_store(spark, options)
    added = list(map(parse_feature, options.features))
    written = add_features(
        store, _load_ticks(spark, options), added, [_build_trading_session(options)]
    )
    print(f"symbol-days written: {written}")


def _compact(spark: SparkSession, options: Options) -> None:
    """Part a store's current rows from all others, or copy just these into a new store."""
    if options.output:
        copy_store(_open_feature_store(spark, options), options.output)
        return
    print("bytes and paths of the folders no longer read:")
    for folder, size in compact(_open_feature_store(spark, options)).items():
        print(f"{size}\t{folder}")


def _load(spark: SparkSession, options: Options) -> None:
    """Write a stored dataset, or some of its symbols, with one named column per feature."""
    table = _open_feature_store(spark, options).load(
        options.dataset, _build_trading_session(options), options.symbols
    )
    write_clustered(table, options.output)


def _train(spark: SparkSession, options: Options) -> None:
    """Train an autoencoder on a stored dataset, and save it."""
    store = _open_feature_store(spark, options)
    table = store.load(
        options.dataset, _build_trading_session(options), options.symbols
    )
    spec = store.full_spec
    schedule = Schedule(**_get_schedule_overrides(options, Schedule))
    vectors = feature_vectors(table, spec)
    model, scores = Model.fit(
        vectors, spec, options.variational, schedule, _build_trading_session(options)
    )
    model.save(spark, options.model)
    print(
        f"rows: {scores.rows}, loss: {scores.losses[0]:.4f}, baseline: {scores.baseline:.4f}"
    )


def _fit(spark: SparkSession, options: Options) -> None:
    """Train on a stored dataset by one exact step per batch, and print every epoch's loss."""
    store = _open_feature_store(spark, options)
    session = _build_trading_session(options)
    schedule = BatchSchedule(**_get_schedule_overrides(options, BatchSchedule))
    dataset = StoredDataset.load(store, options.dataset, session, options.symbols)
    if options.start_from:
        start = Model.load(spark, options.start_from)
        start.check_features(store.full_spec, session)
        network = start.network
    else:
        network = dataset.new_network(options.variational, schedule.seed)
    model, losses = dataset.fit(network, schedule)
    model.save(spark, options.model)
    print(
        *(f"epoch {epoch}: loss {loss:.4f}" for epoch, loss in enumerate(losses)),
        sep="\n",
    )


def _encode(spark: SparkSession, options: Options) -> None:
    """Write the latent state and loss of every bucket of a stored dataset."""
    store = _open_feature_store(spark, options)
    model = Model.load(spark, options.model)
    model.check_features(store.full_spec, _build_trading_session(options))
    table = store.load(
        options.dataset, _build_trading_session(options), options.symbols
    )
    write_clustered(
        model.score(feature_vectors(table, store.full_spec)), options.output
    )


def _generate(spark: SparkSession, options: Options) -> None:
    """Write features decoded from a variational model's prior, as vectors and by name."""
    model = Model.load(spark, options.model)
    named = (
        f"features[{index}] AS {name}" for index, name in enumerate(model.scaling.names)
    )
    generated = model.generate(spark, options.count, options.seed)
    generated.selectExpr("*", *named).write.parquet(options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Start or restart a streaming job on the files that land in <data>/<table>/."""
    make_job, tables = STREAMS[options.job]
    feeds = [
        read_file_stream(spark, f"{options.data}/{table}", SCHEMAS[table])
        for table in tables
    ]
    job = make_job(spark, options.output)
    if options.compact:
        print("folders no longer read:", *job.compact(), sep="\n")
    job.start(*feeds, interval=options.interval).awaitTermination()


def _run(spark: SparkSession, options: Options) -> None:
    """Run a ready-made job; its result goes to <output>/result, its stores beside that."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    arguments = {}
    if "output" in parameters:
        arguments["output"] = f"{options.output}/stored"
    if changes := _get_schedule_overrides(options, Schedule):
        if "schedule" not in parameters:
            raise ValueError(f"{options.job} takes no training schedule")
        arguments["schedule"] = replace(parameters["schedule"].default, **changes)
    result = job(spark, options.data, **arguments)
    result.write.parquet(f"{options.output}/result")


def _build_feature_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--session", choices=SESSION_PRESETS, default="fullday")
    parser.add_argument(
        "--hours", nargs=2, metavar="HH:MM", help="start and end, if not a preset"
    )
    parser.add_argument("--unit", choices=UNIT_SECONDS, default="MINUTE")
    parser.add_argument("--step", type=int, default=1, help="units per bucket")
    parser.add_argument("--zone", default=EXCHANGE_ZONE)
    parser.add_argument(
        "--displace-open", action="store_true", help="skip the opening bucket"
    )
    parser.add_argument("--venue", default=LISTING_VENUE)
    parser.add_argument("--tick-size", type=float, default=TICK_SIZE)
    return parser


def _build_tick_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the Parquet tables")
    source.add_argument(
        "--tables", nargs=3, metavar=TICK_TABLES, help="catalog tables instead"
    )
    return parser


def _build_schedule_parser(schedule: type) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group(
        "schedule", inspect.getdoc(schedule).replace("``", "")
    )
    for field in fields(schedule):
        group.add_argument(
            f"--{field.name.replace('_', '-')}", type=type(field.default)
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(
        action: Callable, paths: str, *parents: argparse.ArgumentParser
    ) -> Callable:
        text = inspect.getdoc(action)
        sub = commands.add_parser(
            action.__name__[1:], help=text, description=text, parents=parents
        )
        sub.set_defaults(action=action)
        for name in paths.split():
            sub.add_argument(f"--{name}", required=True)
        return sub.add_argument

    source = _build_tick_parser()
    settings = _build_feature_parser()
    chosen = argparse.ArgumentParser(add_help=False)
    chosen.add_argument("--symbols", nargs="+", help="by default, all")
    loaded = argparse.ArgumentParser(add_help=False, parents=[settings, chosen])
    loaded.add_argument(
        "--with-added", action="store_true", help="also the features of 'widen'"
    )

    command(_features, "output", source, settings, chosen)("--dates", nargs="+")
    command(_refresh, "store", source, settings)("--loaded-since", metavar="DATE")
    command(_compact, "store", settings)("--output", help="a new folder to copy into")
    command(_load, "store dataset output", loaded)
    command(_encode, "store dataset model output", loaded)
    command(_run, "data output", _build_schedule_parser(Schedule))(
        "job", choices=JOBS, metavar="JOB"
    )

    add = command(_widen, "store", source, settings)
    add(
        "features",
        nargs="+",
        help="such as book:mean:spread or orders:volume:new:buy:25",
    )

    add = command(_backfill, "store dataset", source, settings, chosen)
    add("--dates", nargs="+")
    add("--span", choices=DATE_PRESETS)
    add("--start", default=PRESET_START, help="first day of the span")
    add("--overwrite", action="store_true")
    add(
        "--redefine",
        action="store_true",
        help="replace the dataset's dates instead of adding",
    )

    add = command(
        _train, "store dataset model", loaded, _build_schedule_parser(Schedule)
    )
    add("--variational", action="store_true")

    add = command(
        _fit, "store dataset model", loaded, _build_schedule_parser(BatchSchedule)
    )
    add("--variational", action="store_true")
    add("--start-from", metavar="MODEL", help="a saved model, instead of a new network")

    add = command(_generate, "model output")
    add("--count", type=int, required=True)
    add("--seed", type=int, default=0)

    add = command(_stream, "data output")
    add("job", choices=STREAMS)
    add(
        "--compact",
        action="store_true",
        help="first merge the small batches of earlier runs",
    )
    add(
        "--interval",
        help="such as '1 minute'; by default, process what is there and stop",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "jobs":
        print("\n".join(f"{name:32} {summary(job)}" for name, job in JOBS.items()))
        return
    try:
        options.action(
            create_session_builder(f"tickloom {options.command}").getOrCreate(), options
        )
    except (ValueError, MissingDaysError) as error:
        parser.error(str(error))

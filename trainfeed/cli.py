"""Command-line interface: ``python -m trainfeed <command>``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trainfeed.operators.batching import Schedule
from trainfeed.operators.networks import Network, OnnxNetwork, PatchNetwork
from trainfeed.operators.pictures.codecs import JPEG, PILLOW, PNG, PNG_OR_JPEG
from trainfeed.operators.tuning import GRID_RATES
from trainfeed.plans.classifier import Classifier, train_to_convergence
from trainfeed.plans.datasets import prepare_datasets
from trainfeed.plans.preprocess import store_features
from trainfeed.plans.recipes import RECIPES
from trainfeed.plans.search import SearchSettings
from trainfeed.plans.wide_workflow import WideSettings, run_wide_workflow
from trainfeed.plans.workflow import Settings, run_workflow
from trainfeed.runtime import repartition_if_small
from trainfeed.sources.tables import read_table

CODECS = {"png": PNG, "jpeg": JPEG, "any": PNG_OR_JPEG, "pillow": PILLOW}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a Spark session configured by the environment."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.builder.appName("trainfeed").getOrCreate(), options)


def _run_prepare(spark: SparkSession, options: Namespace) -> None:
    """Cache a label dictionary and training and validation sets."""
    images_df = read_table(spark, options.table, options.format)
    datasets = prepare_datasets(
        images_df, options.key, options.output, CODECS[options.files]
    )
    print(
        f"photos: {len(datasets.train)} train, {len(datasets.val)} val, {len(datasets.quarantine)} set aside"
    )
    print(f"classes: {datasets.n_classes}")
    print(f"datasets: {datasets.path}")


def _features(spark: SparkSession, options: Namespace) -> None:
    """Store a frozen network's pooled features of every usable photo."""
    stored_features = store_features(
        read_table(spark, options.table, options.format),
        options.key,
        RECIPES[options.recipe],
        _load_network(spark, options),
        codec=CODECS[options.files],
        output_dir=options.output,
    )
    print(f"features: {stored_features.path}")


def _run_converge(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model with every step spread over the cluster, for the largest tables."""
    images_df = read_table(spark, options.table, options.format)
    codec = CODECS[options.files]
    datasets = prepare_datasets(images_df, options.key, options.output, codec)
    recipe = RECIPES[options.recipe]
    network = _load_network(spark, options)
    model, metrics_df = train_to_convergence(
        spark, datasets, recipe, network, codec=codec
    )
    metrics_df.show()
    print(f"model: {model.save(spark, options.output)}")


def _run_workflow(spark: SparkSession, options: Namespace) -> None:
    """Cache, train, tune and train on several workers. A rerun skips finished stages."""
    settings = Settings(
        RECIPES[options.recipe],
        _load_network(spark, options),
        key=options.key,
        table_format=options.format,
        codec=CODECS[options.files],
        schedule=Schedule(options.epochs, options.batch_size, options.workers),
        search=SearchSettings(n_trials=options.trials),
        use_best_rate=options.use_best_rate,
    )
    result = run_workflow(spark, options.table, options.cache, options.output, settings)
    result.stages.show(options.trials + 2, truncate=False)
    print(f"model: {result.model_path}")


def _run_wide(spark: SparkSession, options: Namespace) -> None:
    """Cache, tune and save with every step shared by many workers. A rerun resumes."""
    settings = WideSettings(
        RECIPES[options.recipe],
        _load_network(spark, options),
        options.rates,
        options.workers,
        options.batch_size,
        options.epochs,
        key=options.key,
        table_format=options.format,
        codec=CODECS[options.files],
    )
    result = run_wide_workflow(
        spark, options.table, options.cache, options.output, settings
    )
    result.trials.show(len(options.rates), truncate=False)
    print(f"model: {result.model_path}")


def _run_classify(spark: SparkSession, options: Namespace) -> None:
    """Write a saved model's label and confidence for every picture."""
    model = Classifier.load(
        spark, options.model, _load_network(spark, options), RECIPES[options.recipe]
    )
    images_df = read_table(spark, options.table, options.format).select(
        options.key, "content"
    )
    model.classify(
        repartition_if_small(images_df), CODECS[options.files]
    ).write.parquet(options.output)
    print(f"predictions: {options.output}")


def _load_network(spark: SparkSession, options: Namespace) -> Network:
    if options.network.endswith(".onnx"):
        channels_first = RECIPES[options.recipe].tensor.channels_first
        return OnnxNetwork.load(spark, options.network, channels_first)
    return PatchNetwork.load(read_table(spark, options.network), options.recipe)


def _build_parser() -> ArgumentParser:
    table_parser = ArgumentParser(add_help=False)
    table_parser.add_argument(
        "table", help="path of a table with a key, content and label"
    )
    table_parser.add_argument("output", help="folder for the results")
    table_parser.add_argument(
        "--format", default="parquet", help="the name of a Spark source"
    )
    table_parser.add_argument(
        "--key", default="photo_id", help="a column that is unique and never null"
    )
    table_parser.add_argument(
        "--files", choices=CODECS, default="any", help="accepted picture formats"
    )

    model_parser = ArgumentParser(add_help=False, parents=[table_parser])
    model_parser.add_argument("--recipe", choices=RECIPES, required=True)
    model_parser.add_argument(
        "--network", required=True, help="an .onnx file, or a table of layers"
    )

    parser = ArgumentParser(prog="trainfeed")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, parent: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("prepare", _run_prepare, table_parser)
    add_command("features", _features, model_parser)
    add_command("converge", _run_converge, model_parser)
    add_command("classify", _run_classify, model_parser).add_argument(
        "--model", required=True
    )
    workflow_parser = add_command("workflow", _run_workflow, model_parser)
    workflow_parser.add_argument(
        "--cache", required=True, help="folder for the cached sets"
    )
    workflow_parser.add_argument("--epochs", type=int, default=5)
    workflow_parser.add_argument(
        "--batch-size", type=int, default=32, help="rows per worker and step"
    )
    workflow_parser.add_argument("--workers", type=int, default=2)
    workflow_parser.add_argument("--trials", type=int, default=2)
    workflow_parser.add_argument(
        "--use-best-rate", action="store_true", help="in the last stage"
    )
    wide_parser = add_command("wide", _run_wide, model_parser)
    wide_parser.add_argument(
        "--cache", required=True, help="folder for the cached sets"
    )
    wide_parser.add_argument("--epochs", type=int, default=5)
    wide_parser.add_argument(
        "--batch-size", type=int, help="by default, a quarter of a worker's shard"
    )
    wide_parser.add_argument("--workers", type=int, default=8)
    wide_parser.add_argument(
        "--rates", type=float, nargs="+", default=GRID_RATES, help="per worker"
    )
    return parser

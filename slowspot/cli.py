"""Audit notebooks for Spark performance anti-patterns, as a whole or one stage at a time."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slowspot import schemas
from slowspot.functions.notebook_text import HEADER
from slowspot.operators.discovery import NameFilter, list_notebooks
from slowspot.operators.inference import CallPolicy
from slowspot.operators.prompts import DEFAULT_TEMPLATE, find_template
from slowspot.operators.rewrites import compare_code
from slowspot.plans.aggregate import aggregate
from slowspot.plans.analyze import analyze_with_model, analyze_with_rules
from slowspot.plans.audit import Analyzer, audit
from slowspot.plans.budget import audit_within_budget
from slowspot.plans.explore import explore
from slowspot.plans.extract import extract, extract_inventory_snapshot
from slowspot.plans.refresh import refresh
from slowspot.plans.release import HEADER_LINE, release_rewrites
from slowspot.plans.runs import log
from slowspot.plans.upsert import upsert_inventory
from slowspot.session import build_session
from slowspot.sources.catalog import (
    INVENTORY,
    PATTERNS,
    RESULTS,
    SESSION_CATALOG,
    AuditTables,
)
from slowspot.sources.datasets import Datasets
from slowspot.sources.file_stores import open_store
from slowspot.sources.file_workspace import FileWorkspace
from slowspot.sources.hadoop_fs import qualified
from slowspot.sources.hosted_model import HOSTED_POLICY, TOKEN_VARIABLE, hosted_model
from slowspot.sources.recorded_model import latest_reply_model
from slowspot.sources.workspace import Workspace, build_roots_df

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Every command first creates the schema and tables that are absent."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if "model" in options and bool(options.model) != bool(
        options.endpoint or options.replay
    ):
        parser.error("--model goes together with --endpoint or --replay")
    logging.basicConfig(format="%(message)s\n")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)

    spark = build_session()
    location = _resolve_table_location(spark, options)
    tables = AuditTables(
        spark, options.schema, options.catalog, location, options.format
    )
    tables.set_up()
    options.command(tables, options)


def _setup(tables: AuditTables, options: Options) -> None:
    """Create the schema and its tables."""
    log.info("The tables in %s.%s are ready.", options.catalog, options.schema)


def _extract(tables: AuditTables, options: Options) -> None:
    """Scan the roots and replace the inventory."""
    extract(
        tables,
        *_open_workspace(tables.spark, options),
        _build_name_filter(options),
        options.distinct_paths,
    )


def _refresh(tables: AuditTables, options: Options) -> None:
    """Merge a snapshot into the inventory. With a model, also analyse the changes and aggregate."""
    spark = tables.spark
    names = _build_name_filter(options)
    workspace, roots = _open_workspace(spark, options)
    if options.model:
        guidance = _read_optional_parquet(spark, options.guidance, schemas.GUIDANCE)
        refresh(
            tables,
            workspace,
            roots,
            names=names,
            guidance=guidance,
            **_build_model_settings(spark, options),
        )
    else:
        fresh = extract_inventory_snapshot(workspace, roots, names)
        upsert_inventory(tables, fresh, list_notebooks(workspace.objects))


def _analyze(tables: AuditTables, options: Options) -> None:
    """Analyse the inventory, with the rules unless a model is named, and replace the results."""
    _build_analyzer(tables.spark, options)(tables, tables.read(INVENTORY))


def _aggregate(tables: AuditTables, options: Options) -> None:
    """Roll the results up into patterns and priorities."""
    aggregate(
        tables,
        tables.read(RESULTS),
        _read_optional_parquet(tables.spark, options.guidance, schemas.GUIDANCE),
    )


def _audit(tables: AuditTables, options: Options) -> None:
    """Extract, analyse and aggregate."""
    spark = tables.spark
    audit(
        tables,
        *_open_workspace(spark, options),
        _build_analyzer(spark, options),
        _build_name_filter(options),
        options.distinct_paths,
        _read_optional_parquet(spark, options.guidance, schemas.GUIDANCE),
    )


def _explore(tables: AuditTables, options: Options) -> None:
    """Deliver the standard reports as tables."""
    explore(tables, tables.read(INVENTORY), tables.read(RESULTS), tables.read(PATTERNS))


def _release(tables: AuditTables, options: Options) -> None:
    """Store the rewrites that pass every check as notebooks, and quarantine the others."""
    results = tables.read(RESULTS)
    inventory = tables.read(INVENTORY)
    checks = _load_rule_settings(tables.spark, options)
    release_rewrites(
        tables, results, inventory, header_line=options.header_line, **checks
    )


def _superseded(tables: AuditTables, options: Options) -> None:
    """Print the folders of old table versions, which are safe to remove."""
    for folder in tables.superseded():
        print(folder)


def _show(tables: AuditTables, options: Options) -> None:
    """Print one notebook's findings, source and rewrite."""
    row = compare_code(
        tables.read(RESULTS), tables.read(INVENTORY), options.path
    ).first()
    if row is None:
        raise SystemExit(f"{options.path} has no source with a result.")
    for name, value in row.asDict().items():
        print(f"--- {name}\n{value}")


def _resolve_table_location(spark: SparkSession, options: Options) -> str | None:
    """Where the tables lie. A catalog that ends with the session needs a place to find them in."""
    if options.location:
        return qualified(spark, options.location)
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if in_memory and options.catalog == SESSION_CATALOG:
        return qualified(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{options.schema}.db"
        )
    return None


def _open_workspace(
    spark: SparkSession, options: Options
) -> tuple[Workspace, DataFrame]:
    roots = build_roots_df(spark, options.root or ["/"])
    if options.snapshot:
        return Datasets(spark, options.snapshot).workspace, roots
    return FileWorkspace(open_store(options.files)), roots


def _build_name_filter(options: Options) -> NameFilter:
    return NameFilter(options.include, options.exclude)


def _build_analyzer(spark: SparkSession, options: Options) -> Analyzer:
    if not options.model:
        return partial(
            analyze_with_rules,
            header=options.header,
            **_load_rule_settings(spark, options),
        )
    if options.budget is not None:
        settings = _load_rule_settings(spark, options) | _build_model_settings(
            spark, options
        )
        return partial(audit_within_budget, budget=options.budget, **settings)
    return partial(
        analyze_with_model,
        retry_failed=options.retry_failed,
        share_calls=options.share_calls,
        **_build_model_settings(spark, options),
    )


def _load_rule_settings(
    spark: SparkSession, options: Options
) -> dict[str, DataFrame | None]:
    table_meta = _read_optional_parquet(spark, options.table_meta, schemas.TABLE_META)
    return {
        "table_meta": table_meta or spark.createDataFrame([], schemas.TABLE_META),
        "custom_rules": _read_optional_parquet(
            spark, options.custom_rules, schemas.CUSTOM_RULES
        ),
    }


def _build_model_settings(spark: SparkSession, options: Options) -> dict[str, Any]:
    template = DEFAULT_TEMPLATE
    if options.templates:
        templates = _read_optional_parquet(spark, options.templates, schemas.TEMPLATES)
        template = find_template(templates, options.template)
        if template is None:
            raise SystemExit(
                f"{options.templates} has no template named {options.template}."
            )
    if options.replay:
        replies = _read_optional_parquet(spark, options.replay, schemas.REPLIES)
        model = latest_reply_model(options.model, replies, "notebook_path")
        policy = CallPolicy()
    else:
        model = hosted_model(options.model, options.endpoint, options.token_variable)
        policy = CallPolicy(
            *(getattr(options, setting.name) for setting in fields(CallPolicy))
        )
    return {"model": model, "template": template, "policy": policy}


def _read_optional_parquet(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slowspot", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *option_groups) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in (_table_options, *option_groups):
            add_options(subparser)
        return subparser

    add(_setup)
    add(_extract, _source_options, _scan_options)
    refreshing = add(_refresh, _scan_options, _model_options, _guidance_options)
    refreshing.add_argument("--snapshot", required=True, metavar="FOLDER")
    add(_analyze, _analysis_options)
    add(_aggregate, _guidance_options)
    add(_audit, _source_options, _scan_options, _analysis_options, _guidance_options)
    add(_explore)
    add(_release, _rule_options).add_argument(
        "--header-line", default=HEADER_LINE, metavar="TEXT"
    )
    add(_superseded)
    add(_show).add_argument("path", help="the notebook's path")
    return parser


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", default=SESSION_CATALOG)
    parser.add_argument("--schema", default="slowspot")
    parser.add_argument(
        "--location", help="folder for the tables; default Spark's warehouse"
    )
    parser.add_argument("--format", default="parquet", help="format of the tables")
    parser.add_argument(
        "--quiet", action="store_true", help="print warnings only, no reports"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files", metavar="FOLDER", help="a tree of source files, as path or URI"
    )
    source.add_argument(
        "--snapshot", metavar="FOLDER", help="workspace objects and exports"
    )
    parser.add_argument(
        "--distinct-paths", action="store_true", help="ignore overlaps of roots"
    )


def _scan_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", action="append", help="folder to scan; may repeat; default /"
    )
    parser.add_argument(
        "--include", metavar="TEXT", help="take only names that hold this text"
    )
    parser.add_argument(
        "--exclude", metavar="TEXT", help="skip names that hold this text"
    )


def _guidance_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--guidance", metavar="PARQUET", help="a team's own advice per category"
    )


def _analysis_options(parser: argparse.ArgumentParser) -> None:
    _rule_options(parser)
    _model_options(parser)
    parser.add_argument(
        "--header", default=HEADER, metavar="TEXT", help="end of a header line"
    )
    parser.add_argument(
        "--retry-failed", action="store_true", help="ask again where a call failed"
    )
    parser.add_argument(
        "--share-calls", action="store_true", help="ask once about equal sources"
    )
    parser.add_argument(
        "--budget", type=int, help="characters for the model; rules do the rest"
    )


def _rule_options(parser: argparse.ArgumentParser) -> None:
    rules = parser.add_argument_group("analysis with rules")
    rules.add_argument(
        "--table-meta", metavar="PARQUET", help="sizes and partitioning of tables"
    )
    rules.add_argument(
        "--custom-rules", metavar="PARQUET", help="a team's own patterns"
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    model = parser.add_argument_group("analysis with a model")
    model.add_argument("--model", metavar="NAME")
    answers = model.add_mutually_exclusive_group()
    answers.add_argument(
        "--endpoint", metavar="URL", help="base URL of a chat-completions service"
    )
    answers.add_argument(
        "--replay", metavar="PARQUET", help="answer from a log of earlier calls"
    )
    model.add_argument("--token-variable", default=TOKEN_VARIABLE, metavar="NAME")
    model.add_argument("--templates", metavar="PARQUET", help="a team's own prompts")
    model.add_argument("--template", default="audit", metavar="NAME")
    for setting in fields(CallPolicy):
        default = getattr(HOSTED_POLICY, setting.name)
        flag = "--" + setting.name.replace("_", "-")
        model.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )

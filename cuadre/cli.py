"""Command-line interface with one subcommand per job, report, model and stream."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from cuadre import models, plans, reports, streaming
from cuadre.corrections.differences import (
    CORRECTED_FIELDS_BY_ENTITY,
    EDITED_FIELDS_BY_ENTITY,
)
from cuadre.corrections.move_fields import CORRECTION_LISTS
from cuadre.operators.lineage import temporary_stages
from cuadre.plans.sheet_billing import ROUTES
from cuadre.refunds.rules import ALL_RULES
from cuadre.session import build_session
from cuadre.settings import DEFAULT_SETTINGS, Period, Settings, read_settings
from cuadre.sources.csv_files import write_csv
from cuadre.sources.erp_export import ALL_FIELDS
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.runner import LandingZone

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_RULE_NUMBERS = [rule.number for rule in ALL_RULES]

# Maps each parameter of a command function to its CLI flags.
_FLAGS = {
    "data_dir": {
        "--data": {"required": True, "help": "the books, or an earlier output folder"}
    },
    "old_dir": {"--old": {"required": True, "help": "the books before the changes"}},
    "corrected_dir": {
        "--corrected": {"required": True, "help": "the books just after them"}
    },
    "out_dir": {
        "--out": {"required": True, "help": "output folder; give it again to resume"}
    },
    "csv_dir": {"--csv": {"required": True, "help": "folder of the CSV files to load"}},
    "books_dir": {
        "--data": {"help": "the books whose jobs are to see the loaded rows"}
    },
    "line_breaks": {
        "--line-breaks": {
            "action": argparse.BooleanOptionalAction,
            "help": "cells span lines",
        }
    },
    "candidates": {
        "--candidates": {"required": True, "help": "their folder, or a CSV copy"}
    },
    "buckets": {
        "--buckets": {"type": int, "help": "by default, the shuffle partitions"}
    },
    "list_name": {
        "--list": {"required": True, "help": "name of the work list to replace"}
    },
    "tree": {"--tree": {"required": True, "help": "root of the folder to load"}},
    "export_dir": {
        "--exports": {"required": True, "help": "folder of the ERP's exports"}
    },
    "xml_dir": {
        "--xml": {"help": "folder tree of the fiscal XML, in place of the books' table"}
    },
    "sheets": {
        f"--{name}-sheet": {
            "metavar": "CSV",
            "help": f"sheet with the column {route.column}",
        }
        for name, route in ROUTES.items()
    },
    "real_folder": {
        "--real-folder": {"action": "store_true", "help": "--data is the tree itself"}
    },
    "compared": {
        "--with-edits": {
            "action": "store_true",
            "help": "also edited fields and totals",
        }
    },
    "lists": {
        "--lists": {
            "nargs": "+",
            "choices": CORRECTION_LISTS,
            "default": CORRECTION_LISTS,
        }
    },
    "fields": {
        "--fields": {"nargs": "+", "choices": ALL_FIELDS, "default": ALL_FIELDS}
    },
    "settings": {
        "--settings": {
            "type": Path,
            "help": "TOML file of settings; other flags override it",
        },
        "--run-date": _DATE_ARG_OPTIONS,
        "--period": _DATE_ARG_OPTIONS | {"nargs": 2},
        "--shared-folder": {
            "help": "tree of XML and exports, in place of the books' table"
        },
        "--tax-rates": {
            "metavar": "CSV",
            "help": "rows of tax_id,percent,first_day,last_day",
        },
        "--trial-orders": {
            "type": int,
            "help": "create documents for only this many orders",
        },
    },
    "rules": {
        "--rules": {
            "nargs": "+",
            "type": int,
            "choices": _RULE_NUMBERS,
            "default": _RULE_NUMBERS,
        },
        "--allow-list": {"help": "take only the orders on this work list"},
        "--deny-list": {"help": "leave out the orders on this work list"},
    },
    "landing": {
        "--landing": {"required": True, "help": "folder in which the files arrive"},
        "--files-per-batch": {"type": int, "default": LandingZone.files_per_batch},
        "--state-partitions": {
            "type": int,
            "help": "fixed for good at the stream's first start",
        },
    },
    "warehouse": {
        "--jdbc-url": {"required": True},
        "--jdbc-properties": {
            "type": Path,
            "help": "JSON file with user, password and the like",
        },
    },
}


def _build_settings(flags: argparse.Namespace) -> Settings:
    overrides = {
        "run_date": flags.run_date,
        "period": flags.period and Period(*flags.period),
        "shared_folder": flags.shared_folder,
        "tax_rates": flags.tax_rates,
        "trial_orders": flags.trial_orders,
    }
    base = read_settings(flags.settings) if flags.settings else DEFAULT_SETTINGS
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


# Maps each parameter to a function that resolves its value from the parsed flags.
_ARG_RESOLVERS: dict[str, Callable[[argparse.Namespace], object]] = {
    "data_dir": lambda flags: flags.data,
    "old_dir": lambda flags: flags.old,
    "corrected_dir": lambda flags: flags.corrected,
    "out_dir": lambda flags: flags.out,
    "csv_dir": lambda flags: flags.csv,
    "books_dir": lambda flags: flags.data,
    "line_breaks": lambda flags: flags.line_breaks,
    "candidates": lambda flags: flags.candidates,
    "buckets": lambda flags: flags.buckets,
    "list_name": lambda flags: flags.list,
    "tree": lambda flags: flags.tree,
    "export_dir": lambda flags: flags.exports,
    "xml_dir": lambda flags: flags.xml,
    "sheets": lambda flags: {
        name: path for name in ROUTES if (path := getattr(flags, f"{name}_sheet"))
    },
    "real_folder": lambda flags: flags.real_folder,
    "compared": lambda flags: (
        EDITED_FIELDS_BY_ENTITY if flags.with_edits else CORRECTED_FIELDS_BY_ENTITY
    ),
    "lists": lambda flags: flags.lists,
    "fields": lambda flags: flags.fields,
    "settings": _build_settings,
    "rules": lambda flags: [
        replace(rule, allow_list=flags.allow_list, deny_list=flags.deny_list)
        for rule in ALL_RULES
        if rule.number in flags.rules
    ],
    "landing": lambda flags: LandingZone(
        flags.landing, flags.files_per_batch, flags.state_partitions
    ),
    "warehouse": lambda flags: Warehouse(
        flags.jdbc_url,
        json.loads(flags.jdbc_properties.read_text()) if flags.jdbc_properties else {},
    ),
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the exported functions whose first parameter is `spark`, keyed by name."""
    exported = {
        name: getattr(package, name)
        for package in (plans, reports, models, streaming)
        for name in package.__all__
    }
    return {
        name: func
        for name, func in exported.items()
        if _parameter_names(func)[0] == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command function's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="cuadre", description="Close a seller's books on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in discover_commands().items():
        doc = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _parameter_names(func):
            for flag, options in _FLAGS.get(parameter, {}).items():
                subparser.add_argument(flag, **options)
        subparser.add_argument("--save", help="write the result to this new folder")
        subparser.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    flags = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    func = discover_commands()[flags.command]
    kwargs = {
        name: _ARG_RESOLVERS[name](flags)
        for name in _parameter_names(func)
        if name in _ARG_RESOLVERS
    }
    with temporary_stages():
        result = func(build_session(), **kwargs)
        if flags.save is None:
            result.show()
        elif flags.format == "csv":
            write_csv(result, flags.save)
        else:
            result.write.format(flags.format).save(flags.save)


def _parameter_names(func: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(func).parameters)

"""CLI for the recommendation job: reads five CSV exports and writes one CSV result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields

from aislerank.plans.recommend import recommend_all
from aislerank.session import session
from aislerank.settings import JOB, JobSettings, ModelSettings, OutlierLimits
from aislerank.sources.csv_files import InputPaths


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aislerank",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    for field in fields(InputPaths):
        add(f"--{field.name.replace('_', '-')}", required=True, metavar="CSV")
    add("--output", required=True, metavar="FOLDER")
    add("--work", metavar="FOLDER", help="where finished stages are kept for a restart")
    add("--list-length", type=int, default=JOB.list_length, help="products per list")
    add(
        "--user-factors",
        type=int,
        default=JOB.user_model.factor_count,
        help="model size",
    )
    add(
        "--cohort-factors",
        type=int,
        default=JOB.cohort_model.factor_count,
        help="model size",
    )
    add(
        "--user-passes",
        type=int,
        default=JOB.user_model.max_passes,
        help="limit of a fit",
    )
    add(
        "--cohort-passes",
        type=int,
        default=JOB.cohort_model.max_passes,
        help="limit of a fit",
    )
    add(
        "--tolerance",
        type=float,
        default=JOB.user_model.tolerance,
        help="gain that ends a fit",
    )
    add(
        "--penalty",
        type=float,
        default=JOB.user_model.penalty,
        help="L2 weight of all models",
    )
    add("--click-limit", type=int, default=JOB.limits.click, help="outliers start here")
    add(
        "--purchase-limit",
        type=int,
        default=JOB.limits.purchase,
        help="outliers start here",
    )
    add(
        "--rank-with-biases",
        action="store_true",
        help="rank by the whole predicted rating",
    )
    add("--text-ids", action="store_true", help="read user and product ids as text")
    add(
        "--timestamps",
        action="store_true",
        help="read dt as a timestamp instead of a date",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    paths = InputPaths(
        **{field.name: getattr(args, field.name) for field in fields(InputPaths)}
    )
    shared_params = args.penalty, args.tolerance
    settings = JobSettings(
        OutlierLimits(args.click_limit, args.purchase_limit),
        ModelSettings(args.user_factors, args.user_passes, *shared_params),
        ModelSettings(args.cohort_factors, args.cohort_passes, *shared_params),
        args.list_length,
        args.rank_with_biases,
    )
    column_types = (
        {"user_id": "string", "product_id": "string"} if args.text_ids else {}
    )
    if args.timestamps:
        column_types["dt"] = "timestamp"
    result = recommend_all(
        session(), paths, args.output, settings, args.work, column_types
    )
    for tier, history in sorted(result.histories.items()):
        print(
            f"{tier} model: {len(history)} passes, training RMSE {history[-1].train_rmse:.4g}"
        )
    for tier, num_targets in sorted(result.rows.groupBy("tier").count().collect()):
        print(f"{tier}: {num_targets} targets")


if __name__ == "__main__":
    main()

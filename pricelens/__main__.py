"""Command line: build and publish the marts of one market or of all.

    python -m pricelens build --data DIR --out DIR [--market NAME] [--as-of YYYY-MM-DD]
    python -m pricelens report NAME --data DIR [--show N]
"""

from __future__ import annotations

import argparse
import datetime as dt

from .plans import feed, markets, pipeline, publish, quality, reports
from .plans.defaults import today
from .session import build_session

REPORTS = {
    **{n: getattr(pipeline, n) for n in ("price_position", "stage_prices", "turnaround_tiers",
                                         "price_fact", "sku_parts")},
    **{n: getattr(reports, n) for n in dir(reports)
       if not n.startswith("_") and callable(getattr(reports, n))
       and getattr(getattr(reports, n), "__module__", "") == reports.__name__},
    **{n: getattr(feed, n) for n in dir(feed)
       if not n.startswith("_") and callable(getattr(feed, n))
       and getattr(getattr(feed, n), "__module__", "") == feed.__name__},
    **{n: getattr(markets, n) for n in ("all_markets_coverage", "last_scrape_date",
                                        "market_competitor_counts", "cross_market_own_spread")},
    **{n: getattr(quality, n) for n in ("source_not_null_report", "mart_quality_report")},
}


def arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pricelens")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="publish one market's marts, or all markets'")
    b.add_argument("--data", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--market")
    b.add_argument("--as-of", type=dt.date.fromisoformat, default=today(),
                   help="reporting date of the trailing counts (default: today)")
    r = sub.add_parser("report", help="print one report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True)
    r.add_argument("--show", type=int, default=20)
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = arguments(argv)
    spark = build_session()
    if args.command == "build":
        if args.market:
            done = {args.market: publish.build_market(spark, args.data, args.out, args.market,
                                                      args.as_of)}
        else:
            done = publish.build_markets(spark, args.data, args.out, args.as_of)
        for market, paths in done.items():
            for name, path in paths.items():
                print(f"{market}\t{name}\t{path}")
    else:
        REPORTS[args.name](spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

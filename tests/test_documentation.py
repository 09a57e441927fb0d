"""Check that the documented query list is complete and up to date."""

import inspect
import re
from pathlib import Path

from firmlake.queries.catalog import all_queries, all_reports


def test_every_query_is_listed_with_its_summary():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    documented_queries = re.findall(r"(?m)^\| `(\w+)`( \*)? \| (.*\.) \|$", markdown)
    reports = all_reports()
    assert documented_queries == [
        (
            name,
            " *" * (name in reports),
            inspect.getdoc(query).splitlines()[0].replace("``", "`"),
        )
        for name, query in all_queries().items()
    ]

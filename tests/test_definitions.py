"""Tests that every job and report with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cuadre
from cuadre.cli import discover_commands
from cuadre.definitions import get_definition
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_SCALE_CONFIG

COMMANDS_WITH_SQL = sorted(
    set(discover_commands())
    & {p.stem for p in Path(cuadre.__file__).parent.rglob("*.sql")}
)


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark stages.

    The messy dataset also uses the large-scale config, to exercise the query plans for large data.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "messy_dir":
        for key, value in LARGE_SCALE_CONFIG.items():
            session.conf.set(key, value)

    def compare(name):
        return assert_matches_sql(
            discover_commands()[name](session, data_dir), get_definition(name), data_dir
        )

    selected_tests = {item.name for item in request.session.items}
    names = [
        n
        for n in COMMANDS_WITH_SQL
        if f"test_matches_its_definition[{request.param}-{n}]" in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_its_definition(comparisons, name):
    rows_compared = comparisons[name].result()
    assert rows_compared > 0


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_report"):
        get_definition("no_such_report")

"""Every query that has reference SQL beside it must return the same rows as
that SQL does in DuckDB over the same tables (at sf0.01 and on the table copy
with nulls, repeated rows and repeated keys)."""

import importlib
import pkgutil

import pytest

import marketlens.plans
import marketlens.streaming
from tests.helpers import assert_same_rows, data_dir, duck


def _cases():
    cases = []
    modules = [(pkg, info.name) for pkg in (marketlens.plans, marketlens.streaming)
               for info in pkgutil.iter_modules(pkg.__path__)]
    for pkg, name in modules:
        mod = importlib.import_module(f"{pkg.__name__}.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    cases.append(pytest.param(fn, getattr(mod, attr),
                                              id=f"{name}.{fn.__name__}"))
    return cases


CASES = _cases()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn, sql", CASES)
def test_matches_reference_sql(spark, fn, sql, sf):
    base = data_dir(sf)
    actual = fn(spark, base).toPandas()
    expected = duck(base).execute(sql).df()
    assert_same_rows(actual, expected)

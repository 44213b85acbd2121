"""Shared fixtures: one local Spark session and DuckDB views over the inputs."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

from epiframe.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the named scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(ckpt),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


CASE_DEFAULTS = {"date": "2021-01-01", "country": "X", "province_state": None, "confirmed": "10",
                 "deaths": "1", "recovered": "0", "active": "", "new_cases": "1", "new_deaths": "0",
                 "population": "1000000", "continent": "Asia", "ingested_at": None}
VAX_DEFAULTS = {"date": "2021-01-01", "country": "X", "total_vaccinations": "10", "people_vaccinated": "6",
                "people_fully_vaccinated": "4", "boosters": "", "daily_vaccinations": "", "vaccines_used": "A; B",
                "ingested_at": None}


def _rows(spark, schema, defaults, rows):
    import datetime as dt
    out = []
    for i, r in enumerate(rows):
        full = {**defaults, **r}
        if full["ingested_at"] is None:
            full["ingested_at"] = dt.datetime(2023, 7, 1) + dt.timedelta(minutes=i)
        out.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


@pytest.fixture(scope="session")
def make_cases(spark):
    """Build a raw case feed from partial rows (other columns take defaults)."""
    from epiframe import schemas
    return lambda rows: _rows(spark, schemas.CASE_REPORTS, CASE_DEFAULTS, rows)


@pytest.fixture(scope="session")
def make_vax(spark):
    """Build a raw vaccination feed from partial rows."""
    from epiframe import schemas
    return lambda rows: _rows(spark, schemas.VACCINATION_REPORTS, VAX_DEFAULTS, rows)


@pytest.fixture(scope="session")
def make_countries(spark):
    """Build a country dimension from (country, continent, income_group, population) tuples."""
    from epiframe import schemas

    def build(rows):
        full = [(c, cont, f"{cont} - East", inc, pop, 10.0, 30.0, 1000.0, hc) for c, cont, inc, pop, hc in rows]
        return spark.createDataFrame(full, schemas.COUNTRY_REF)
    return build

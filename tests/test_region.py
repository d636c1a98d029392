"""Region id: lookup, idempotence and conflicting departments."""

from __future__ import annotations

import datetime as dt

import pytest

from refresco import schemas
from refresco.operators.region import RegionConflictError, add_region_id


def test_region_added_and_idempotent(spark):
    dep = spark.createDataFrame([(5, "A", 1), (6, "B", None), (5, "A", 1)], schemas.DEPARTAMENTOS)
    day = dt.date(2024, 1, 1)
    ope = spark.createDataFrame(
        [(1, 5, 1, 1, day, 1, "X"), (2, 6, 1, 1, day, 1, "X"), (3, None, 1, 1, day, 1, "X"),
         (1, 5, 1, 1, day, 1, "X")],
        schemas.OPERACIONES,
    )
    once = add_region_id(ope, dep)
    assert sorted((r.id_registro, r.id_region) for r in once.collect()) == [
        (1, 1), (1, 1), (2, None), (3, None),
    ]
    twice = add_region_id(once, dep)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_conflicting_regions_fail(spark):
    dep = spark.createDataFrame([(5, "A", 1), (5, "A", 2)], schemas.DEPARTAMENTOS)
    ope = spark.createDataFrame([], schemas.OPERACIONES)
    with pytest.raises(RegionConflictError):
        add_region_id(ope, dep)

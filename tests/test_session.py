"""Tests for temporary session settings and concurrent step execution."""

from threading import Barrier

import pytest

from firmlake.session import run_concurrently, session_settings


def test_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "firmlake.example": "on"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "on"]
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name):
        inherited = sc.getLocalProperty("firmlake.example")
        sc.setLocalProperty("firmlake.example", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("firmlake.example")

    sc.setLocalProperty("firmlake.example", "caller")
    results = run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b"))
    assert results == [("caller", "a"), ("caller", "b")]


def test_failed_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]

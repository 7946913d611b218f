"""Check that each job expressible in SQL matches its reference query on the sample, edge-case and empty datasets."""

import inspect
from functools import partial
from importlib import import_module
from pkgutil import iter_modules

import pytest

from fallow import plans, streaming
from fallow.plans import audit, audit_sql, notices, notices_sql
from fallow.session import run_concurrently
from tests.helpers import assert_matches_sql


def find_jobs_with_reference_sql() -> list:
    """Pair each function in module ``x`` with the upper-case constant of the same name in ``x_sql``, if one exists."""
    params = []
    for package in (plans, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            if module_info.name.endswith("_sql"):
                module, sql_module = import_module(
                    module_info.name.removesuffix("_sql")
                ), import_module(module_info.name)
                params += [
                    pytest.param(job, getattr(sql_module, name.upper()), id=name)
                    for name, job in inspect.getmembers(module, inspect.isfunction)
                    if job.__module__ == module.__name__
                    and hasattr(sql_module, name.upper())
                ]
    return params


@pytest.fixture
def check(spark, sample_dir, awkward_dir, empty_dir):
    """Return a function that compares a job with its reference SQL on all three datasets concurrently."""

    def check_all_sources(job, sql: str, ignored_columns: tuple[str, ...] = ()) -> None:
        def check_source(source_dir: str) -> None:
            assert_matches_sql(
                job(spark, source_dir).drop(*ignored_columns), source_dir, sql
            )

        run_concurrently(
            spark,
            *(
                partial(check_source, source_dir)
                for source_dir in (sample_dir, awkward_dir, empty_dir)
            ),
        )

    return check_all_sources


@pytest.mark.parametrize(("job", "sql"), find_jobs_with_reference_sql())
def test_job_matches_reference_sql(check, job, sql):
    check(job, sql)


def test_stage_audit_members_match_reference_sql(check):
    check(audit.stage_audit, audit_sql.STAGE_MEMBERS, ("detail",))


def test_desk_notice_envelopes_match_reference_sql(check):
    check(notices.desk_notices, notices_sql.DESK_ENVELOPES, ("notice_id", "body"))


def test_contact_notice_envelopes_match_reference_sql(check):
    check(notices.contact_notices, notices_sql.CONTACT_ENVELOPES, ("notice_id", "body"))

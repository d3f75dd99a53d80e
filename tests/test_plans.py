"""Physical plans of the award reports: no exchange to a single partition
(an unpartitioned window or global aggregate over fact rows) and no Python
evaluation outside the stages meant to run Python."""

import contextlib
import io

import pytest

from grantlake.plans import awards, enrich, institutions, people, programmes, reconcile, reports

JOBS = [
    institutions.institution_summary, institutions.top_institutions_by_year, institutions.address_imputation,
    institutions.hub_assignment, institutions.zip_validity, enrich.enrich_awards, people.contact_table,
    people.person_award_counts, programmes.merge_coded_flags, programmes.investigator_portfolio,
    reconcile.api_xml_field_differences, reports.regional_report, awards.awards_with_investigators,
    awards.duplicate_award_rows,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_partition_and_no_python(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text

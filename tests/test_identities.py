import re
from collections import Counter

import pytest

from clickledger import schemas
from clickledger.reports.applicants import (
    resolve_applicant_identities,
    resolve_identities,
)
from clickledger.sources.location import read_table
from tests.brute_force import smallest_connected
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_identity_resolution_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    applications = read_table(spark, data_dir, "job_application")
    first_id_by_key, edges = {}, []
    contacts = collect_sorted_rows(
        applications, "id", "user_id", "email", "phone_number"
    )
    for row_id, user_id, email, phone in contacts:
        digits = re.sub("[^0-9]", "", phone or "")
        normalized_email = (email or "").strip(" ").lower()
        identifiers = [
            row_id,
            user_id,
            normalized_email or None,
            digits if len(digits) >= 7 else None,
        ]
        match_keys = [key for key in enumerate(identifiers) if key[1] is not None]
        edges += [
            (first_id_by_key.setdefault(key, row_id), row_id) for key in match_keys
        ]
    roots = smallest_connected(edges)
    component_sizes = Counter(roots.values())
    expected = sorted(
        (row_id, root, component_sizes[root]) for row_id, root in roots.items()
    )
    assert (
        collect_sorted_rows(resolve_applicant_identities(spark, data_dir)) == expected
    )


def test_links_transitively_but_ignores_cross_field_matches_and_short_phone_numbers(
    spark,
):
    # The contact details are synthetic test data.
    rows = [
        {"id": 4, "email": "Ann@mail.test ", "user_id": 9},
        {"id": 3, "email": "ann@mail.test", "phone_number": "555-0100"},
        {"id": 2, "phone_number": "(555) 0100"},
        {"id": 5, "user_id": 5550100, "phone_number": "123456", "email": ""},
        {"id": 6, "email": "5550100", "phone_number": "123456"},
        {"id": 7, "phone_number": "05550100", "email": " "},
    ]
    identities = collect_sorted_rows(
        resolve_identities(make_df(spark, schemas.JOB_APPLICATION, rows))
    )
    assert identities == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]

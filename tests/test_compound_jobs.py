import pytest

from molsieve.plans import compounds as C
from tests.conftest import assert_same_rows

CASES = [
    (C.distinct_molecules, C.DISTINCT_MOLECULES_SQL),
    (C.property_histogram, C.PROPERTY_HISTOGRAM_SQL),
    (C.token_distribution, C.TOKEN_DISTRIBUTION_SQL),
    (C.token_length_histogram, C.TOKEN_LENGTH_HISTOGRAM_SQL),
    (C.token_atom_ratio_histogram, C.TOKEN_ATOM_RATIO_HISTOGRAM_SQL),
    (C.filtered_token_distribution, C.FILTERED_TOKEN_DISTRIBUTION_SQL),
    (C.filter_property_bounds, C.FILTER_PROPERTY_BOUNDS_SQL),
    (C.filter_heavy_atoms, C.FILTER_HEAVY_ATOMS_SQL),
    (C.filter_elements, C.FILTER_ELEMENTS_SQL),
    (C.strip_salts, C.STRIP_SALTS_SQL),
    (C.filter_blocked_patterns, C.FILTER_BLOCKED_PATTERNS_SQL),
    (C.filter_rare_tokens, C.FILTER_RARE_TOKENS_SQL),
    (C.check_token_coverage, C.CHECK_TOKEN_COVERAGE_SQL),
    (C.scan_smiles_lines, C.SCAN_SMILES_LINES_SQL),
    (C.scan_smiles_csv, C.SCAN_SMILES_CSV_SQL),
    (C.scan_delimited, C.SCAN_DELIMITED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), sql, root)

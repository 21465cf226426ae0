import os

import pytest

from molsieve.plans import slices as S
from tests.conftest import assert_same_rows

CASES = [
    (S.dedupe_slices, S.DEDUPE_SLICES_SQL),
    (S.find_duplicate_groups, S.FIND_DUPLICATE_GROUPS_SQL),
    (S.count_duplicate_groups, S.COUNT_DUPLICATE_GROUPS_SQL),
    (S.remove_duplicate_rows, S.REMOVE_DUPLICATE_ROWS_SQL),
    (S.duplicate_removal, S.REMOVE_DUPLICATE_ROWS_SQL),
    (S.attachment_histogram, S.ATTACHMENT_HISTOGRAM_SQL),
    (S.molecule_descriptors, S.MOLECULE_DESCRIPTORS_SQL),
    (S.tokenise_smiles, S.TOKENISE_SMILES_SQL),
    (S.explode_decorations, S.EXPLODE_DECORATIONS_SQL),
    (S.number_attachment_points, S.NUMBER_ATTACHMENT_POINTS_SQL),
    (S.validate_slice_rows, S.VALIDATE_SLICE_ROWS_SQL),
    (S.sink_slices_tsv, S.SINK_SLICES_TSV_SQL),
    (S.scaffold_frequency, S.SCAFFOLD_FREQUENCY_SQL),
    (S.decoration_usage, S.DECORATION_USAGE_SQL),
    (S.filter_fragment_clogp, S.FILTER_FRAGMENT_CLOGP_SQL),
    (S.stats_extraction_slices, S.STATS_EXTRACTION_SLICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), sql, root)

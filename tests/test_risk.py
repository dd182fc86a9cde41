"""Test patient profiles and features against reference SQL."""

from tallyforge.plans.risk import features, profile
from tallyforge.plans.risk import sql as expected
from tests.support import assert_matches_sql, parametrize_sql_cases


@parametrize_sql_cases(
    {
        profile.risk_input_profile: expected.INPUT_PROFILE,
        profile.risk_flag_cohorts: expected.FLAG_COHORTS,
        features.risk_feature_table: expected.FEATURE_TABLE,
        features.risk_category_indexes: expected.CATEGORY_INDEXES,
        features.risk_encode_new_patients: expected.ENCODED_NEW_PATIENTS,
        features.risk_flags: expected.RISK_FLAGS,
        features.patient_category_indexes: expected.PATIENT_INDEXES,
        features.patient_feature_vectors: expected.FEATURE_VECTORS,
        features.patient_measurements: expected.MEASUREMENTS,
    }
)
def test_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)

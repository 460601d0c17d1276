"""Tests for the cleaning rules, using a small set of homes whose expected results can be verified by hand."""

import pytest

from fenceline import plans
from fenceline.plans.extract import read_extract
from fenceline.plans.homes import SINGLE_FAMILY, Homes
from tests.support import NAN, rows, write_sources

INLIER_IDS = list(range(1, 13))
UNKNOWN_UNITS, FOUR_UNITS, MANSION, SOLD_AGAIN_IN_2018, PENDING = range(20, 25)
DUPLEX, NO_BEDROOMS, FLAT, UNSOLD, SPARSE, ON_THE_FENCE = range(30, 36)


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    def make_home(parcel_id: int, **overrides) -> dict:
        defaults = {
            "bathroomcnt": 2.0 + parcel_id % 2,
            "bedroomcnt": 3.0,
            "taxvaluedollarcnt": 100.0 + parcel_id,
        }
        return (
            {
                "parcelid": parcel_id,
                "propertylandusetypeid": 1,
                "unitcnt": 1,
                "fips": 6037,
            }
            | defaults
            | overrides
        )

    parcels = [
        *map(make_home, [*INLIER_IDS, SOLD_AGAIN_IN_2018, PENDING, UNSOLD]),
        make_home(UNKNOWN_UNITS, unitcnt=None),
        make_home(FOUR_UNITS, unitcnt=4),
        make_home(MANSION, taxvaluedollarcnt=1e9, poolcnt=1),
        make_home(DUPLEX, unitcnt=2),
        make_home(NO_BEDROOMS, bedroomcnt=0.0),
        make_home(FLAT, propertylandusetypeid=2),
        make_home(
            SPARSE, unitcnt=None, bedroomcnt=NAN, fips=None, poolcnt=1, fireplacecnt=1
        ),
        make_home(ON_THE_FENCE, bathroomcnt=4.5),
    ]
    sales = [
        (parcel["parcelid"], 0.1, "2017-05-01")
        for parcel in parcels
        if parcel["parcelid"] != UNSOLD
    ]
    sales += [(SOLD_AGAIN_IN_2018, 0.2, "2018-01-01"), (PENDING, 0.2, "pending")]
    return write_sources(
        tmp_path_factory.mktemp("homes"),
        properties_2017=parcels,
        predictions_2017=sales,
        propertylandusetype=[(1, SINGLE_FAMILY), (2, "Owned flat")],
    )


def collect_parcel_ids(df) -> list[int]:
    return [parcel_id for (parcel_id,) in rows(df.select("parcelid"))]


@pytest.mark.parametrize("all_columns", [True, False])
def test_each_cleaning_stage_drops_expected_homes(spark, sources, all_columns):
    homes = (
        Homes.from_extract(read_extract(spark, sources))
        if all_columns
        else Homes.from_sources(spark, sources)
    )
    dated_ids = [*INLIER_IDS, UNKNOWN_UNITS, FOUR_UNITS, MANSION]
    cleaned_ids = [*dated_ids, SOLD_AGAIN_IN_2018, PENDING]
    assert collect_parcel_ids(homes.single_family) == [
        *cleaned_ids,
        SPARSE,
        ON_THE_FENCE,
    ]
    assert len(homes.density.kept) == 9
    assert collect_parcel_ids(homes.dense) == [*cleaned_ids, ON_THE_FENCE]
    assert collect_parcel_ids(homes.cleaned) == cleaned_ids
    assert collect_parcel_ids(homes.malformed_dates) == [PENDING]
    assert collect_parcel_ids(homes.dated) == dated_ids
    assert homes.split.sizes == {"train": 9, "validate": 3, "test": 3}


def test_outlier_removal_on_additional_columns_is_opt_in(spark, sources):
    cleaned_df = plans.clean_properties(
        spark, sources, outlier_columns=["bathrooms", "tax_value"]
    )
    assert collect_parcel_ids(cleaned_df) == [
        *INLIER_IDS,
        UNKNOWN_UNITS,
        FOUR_UNITS,
        SOLD_AGAIN_IN_2018,
        PENDING,
    ]

"""Pin the jobs' column lists. The DuckDB reference queries reuse these lists, so they cannot catch errors in them."""

from fenceline.plans import (
    cleaning,
    customers,
    error_analysis,
    error_charts,
    extract,
    flowers,
)
from fenceline.sources.tables import load_table
from tests.support import ALL_TABLES


def names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def test_declared_schemas_match_stored_schemas(spark, tiny_sources):
    for table in ALL_TABLES:
        assert (
            list(table.columns.items())
            == load_table(spark, tiny_sources, table.name).dtypes
        )


def test_extract_columns_and_aliases():
    assert extract.LABEL_COLUMNS == names(
        """airconditioningdesc architecturalstyledesc buildingclassdesc heatingorsystemdesc storydesc
        propertylandusedesc typeconstructiondesc"""
    )
    assert (
        tuple(extract.EXTRACT_COLUMNS)
        == names(
            """parcelid basementsqft bathrooms bedrooms calculatedbathnbr finishedfloor1squarefeet
        calculatedfinishedsquarefeet finishedsquarefeet12 finishedsquarefeet13 finishedsquarefeet15
        finishedsquarefeet50 finishedsquarefeet6 fips fireplacecnt fullbathcnt garagecarcnt garagesqft hashottuborspa
        latitude longitude lotsize poolcnt poolsizesum pooltypeid10 pooltypeid2 pooltypeid7 propertycountylandusecode
        propertyzoningdesc rawcensustractandblock regionidcity regionidcounty regionidneighborhood regionidzip roomcnt
        threequarterbathnbr unitcnt yardbuildingsqft17 yardbuildingsqft26 yearbuilt numberofstories fireplaceflag
        structuretaxvaluedollarcnt tax_value assessmentyear landtaxvaluedollarcnt taxamount taxdelinquencyflag
        taxdelinquencyyear censustractandblock logerror transactiondate"""
        )
        + extract.LABEL_COLUMNS
    )
    assert extract.COLUMN_ALIASES == {
        "bathroomcnt": "bathrooms",
        "bedroomcnt": "bedrooms",
        "garagetotalsqft": "garagesqft",
        "lotsizesquarefeet": "lotsize",
        "taxvaluedollarcnt": "tax_value",
    }


def test_screened_trimmed_and_scaled_columns():
    assert cleaning.SCREENED_COLUMNS == names(
        """bathrooms bedrooms calculatedbathnbr calculatedfinishedsquarefeet finishedsquarefeet12 fips fullbathcnt
        lotsize regionidcity regionidcounty regionidzip roomcnt yearbuilt structuretaxvaluedollarcnt tax_value
        landtaxvaluedollarcnt taxamount censustractandblock logerror"""
    )
    assert cleaning.TRIMMED_COLUMNS == names(
        """bathrooms bedrooms calculatedbathnbr calculatedfinishedsquarefeet finishedsquarefeet12 fullbathcnt lotsize
        yearbuilt structuretaxvaluedollarcnt tax_value landtaxvaluedollarcnt taxamount logerror"""
    )
    assert cleaning.SCALED_FEATURES == names(
        "bathrooms bedrooms calculatedfinishedsquarefeet lotsize yearbuilt latitude longitude tax_value"
    )


def test_plotted_and_ranked_columns():
    assert error_charts.PLOTTED_COLUMNS == names(
        """bathrooms bedrooms calculatedbathnbr calculatedfinishedsquarefeet finishedsquarefeet12 fips latitude
        longitude lotsize regionidzip yearbuilt structuretaxvaluedollarcnt tax_value landtaxvaluedollarcnt
        censustractandblock inverselogerror abslogerror"""
    )
    assert error_analysis.RANKED_FEATURES == names(
        """bathrooms bedrooms calculatedfinishedsquarefeet latitude longitude lotsize yearbuilt
        structuretaxvaluedollarcnt tax_value landtaxvaluedollarcnt"""
    )


def test_customer_and_flower_measure_columns():
    assert customers.MEASURES == names("age annual_income spending_score")
    assert flowers.MEASURES == names(
        "sepal_length sepal_width petal_length petal_width"
    )

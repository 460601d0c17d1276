"""Small source tables of edge-case rows. All data, including the malformed text, is synthetic."""

from random import Random

from fenceline.sources import tables
from tests.support import NAN

SKEWED_PARCEL_ID = 7
CUSTOMER_CSV_HEADER = "customer_id,gender,age,annual_income,spending_score"

# The last two strings sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "007",
    "1E2",
    "a",
    "A",
    'a,"b"\\',
    "x\r\ny\rz\n",
    "#",
    "long, " * 2000,
    "～",
    "😀",
]

INVALID_DATES = [
    None,
    "",
    "0000-01-01",
    "2017-02-30",
    "2017-1-5",
    " 2017-03-01",
    "2017-03-01\n",
    "pending",
    "2017",
]

MALFORMED_CSV_LINES = [
    "1;Male;30;40;50",
    "1,Male,30",
    "1,Male,30,40,50,",
    '1,"Male,30,40,50',
    '1,Ma"le,30,40,50',
    '1,"Male"x,30,40,50',
    " ",
    ",Male,30,40,50",
    '"",Male,old,40,50',
    "1,Male,old,40,50",
    "1,Male,+30,40,50",
    "1,Male, 30,40,50",
    "1,Male,٣٠,40,50",
    "1,Male,30,4.5e3,50",
    "1,Male,30,40,50\n",
    "1234567890123456789,Male,30,40,50",
]

EDGE_CASE_CSV_LINES = [
    "",
    CUSTOMER_CSV_HEADER,
    '"2","Male","30","40","50"',
    '3,"Other, ""self-described""",007,-0,',
    '4,"",31,"",52',
    "5, padded\\,32,42,53",
    '6,"' + 'again, ""and"" ' * 5000 + '",33,43,54',
    "-7,Male,34,999999999999999999,55",
]


def _make_parcel_row(rng: Random, parcel_id: int) -> dict:
    def generate_value(data_type: str):
        if data_type == "string":
            return rng.choice(EDGE_CASE_STRINGS)
        return (
            rng.randint(-3, 40)
            if data_type == "bigint"
            else rng.choice([-0.0, rng.randint(-9, 999) / 4])
        )

    row = {
        name: generate_value(data_type)
        for name, data_type in tables.PROPERTIES.columns.items()
    }
    row |= {lookup.key: rng.choice([1, 2, 3, 4, 5, 6, 99]) for lookup in tables.LOOKUPS}
    row |= {
        "propertylandusetypeid": rng.choice([1] * 12 + [2, 3, 4, 5, 6, 99]),
        "bathroomcnt": rng.choice([2.0, 3.0] * 6 + [0.5, 4.5, 9.0]),
        "bedroomcnt": rng.choice([0.0, -0.0, 1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 10.0]),
        "unitcnt": rng.choice([1] * 6 + [-1, 0, 2, 3, 4]),
        "fips": rng.choice([6037, 6037, 6059, 6111, 1]),
        "regionidzip": rng.choice([100, 100, 101, 102, -5, 1000 + parcel_id]),
        "censustractandblock": rng.choice(
            [
                60590012345678.0,
                60370012340001.5,
                60379999990000.0,
                1e13,
                1e14,
                9999999999999.5,
                -1.0,
                0.0,
                1e30,
            ]
        ),
        "roomcnt": 0.0,
        "basementsqft": None,
        # Sparse enough to be dropped during cleaning, even though downstream stages reference it.
        "lotsizesquarefeet": rng.choice([None, NAN, rng.randint(1, 50) * 100.0]),
    }
    missing_rate = rng.choice([0.03] * 8 + [0.3, 1])
    for name, data_type in tables.PROPERTIES.columns.items():
        if rng.random() < missing_rate:
            row[name] = rng.choice([None, NAN]) if data_type == "double" else None
    return row | {"parcelid": parcel_id}


def _make_transaction_row(rng: Random, parcel: dict) -> tuple:
    log_error = rng.randint(-200, 200) / 1024 + (
        0.125 if parcel.get("regionidzip") == 101 else 0
    )
    transaction_date = f"2017-{rng.randint(1, 12):02}-{rng.choice([1, 28]):02}"
    return (
        parcel["parcelid"],
        rng.choice([log_error] * 20 + [None, NAN, 0.0, -0.0, 3.0]),
        rng.choice(
            [transaction_date] * 60 + INVALID_DATES + ["2018-01-01", "1999-12-31"]
        ),
    )


def _make_customer_row(rng: Random, customer_id: int) -> tuple:
    gender = rng.choice(
        ["Female", "Male"] * 5 + ["male", "Male ", "", None, "a.b`c", "age"]
    )
    return (
        customer_id,
        gender,
        *(rng.choice([rng.randint(20, 60)] * 20 + [None, -70, 300]) for _ in range(3)),
    )


def _make_flower_row(rng: Random, flower_id: int) -> tuple:
    species_index = rng.randrange(3)
    measurements = (
        rng.choice([2 * species_index + rng.randint(0, 24) / 16] * 30 + [None, NAN])
        for _ in range(4)
    )
    return (
        flower_id,
        *measurements,
        rng.choice(["abc"[species_index]] * 8 + [None, "", "A", "a "]),
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Return rows for every source table, keyed by table name. About a third of the transactions duplicate one row."""
    rng = Random(seed)
    parcels = [
        _make_parcel_row(rng, parcel_id) for parcel_id in [*range(-20, 400), 1 << 40]
    ]
    unmatched_parcels = [{"parcelid": None}, {"parcelid": 9999}] * 3
    transactions = [
        _make_transaction_row(rng, parcel)
        for parcel in [*rng.choices(parcels, k=800), *unmatched_parcels]
    ]
    transactions += (
        rng.sample(transactions, 30) + [(SKEWED_PARCEL_ID, 0.25, "2017-06-01")] * 400
    )
    rng.shuffle(transactions)

    customers = [_make_customer_row(rng, customer_id) for customer_id in range(-5, 200)]
    exported_customers = rng.choices(customers, k=100) + [
        _make_customer_row(rng, customer_id) for customer_id in range(150, 250)
    ]
    lines = [
        ",".join("" if value is None else str(value) for value in customer)
        for customer in exported_customers
    ]
    lines += 2 * (MALFORMED_CSV_LINES + EDGE_CASE_CSV_LINES)
    rng.shuffle(lines)

    def make_lookup_rows(label: str) -> list[tuple]:
        return list(
            enumerate(
                [label, label, label.lower(), label + " ", "", None, "unused"], start=1
            )
        )

    return {
        **{lookup.name: make_lookup_rows("Kind") for lookup in tables.LOOKUPS},
        tables.LAND_USE.name: make_lookup_rows("Single Family Residential"),
        tables.PROPERTIES.name: parcels,
        tables.TRANSACTIONS.name: transactions,
        tables.CUSTOMERS.name: customers,
        tables.CUSTOMER_LINES.name: [
            (line_id, "export.csv", line) for line_id, line in enumerate(lines)
        ],
        tables.FLOWERS.name: [
            _make_flower_row(rng, flower_id) for flower_id in range(300)
        ],
    }

"""Builders for small test input tables. All names, provider numbers and amounts are synthetic."""

from collections.abc import Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxlantern.sources import schemas, starter_rules

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    "raw_claims": schemas.RAW_CLAIMS,
    "claim_corrections": schemas.CLAIM_CORRECTIONS,
    "claim_file_lines": schemas.CLAIM_FILE_LINES,
    "visits": schemas.VISITS,
    "outreach_holdouts": schemas.OUTREACH_HOLDOUTS,
    "drug_launches": schemas.DRUG_LAUNCHES,
    "specialty_synonyms": schemas.SPECIALTY_SYNONYMS,
    "drug_catalog": schemas.DRUG_CATALOG,
    "state_territories": schemas.STATE_TERRITORIES,
}
_RULE_TABLES = {
    "specialty_synonyms": [
        {"spelling": spelling, "specialty": name}
        for name, spellings in starter_rules.SPECIALTY_SPELLINGS.items()
        for spelling in spellings
    ],
    "drug_catalog": [
        {"drug_name": name, "drug_class": drug_class, "default_specialty": specialty}
        for name, drug_class, specialty in starter_rules.DRUGS
    ],
    "state_territories": [
        {"state": state, "territory": name}
        for name, states in starter_rules.TERRITORIES.items()
        for state in states.split()
    ],
}


def make_claim(
    row_id,
    npi=1,
    *,
    year=2022,
    claims=1,
    cost=1.0,
    drug="Lipitor",
    kind="brand",
    specialty="NP",
    state="CA",
    country="US",
    flag="",
    last="DOE",
    first="JO",
    patients=1,
    reported=datetime(2023, 3, 1),
) -> dict:
    """Build a raw claim row that is valid by default."""
    values = [npi, last, first, state, country, specialty, drug, kind, year]
    values += [claims, claims, cost, 30, patients, flag]
    return {
        "row_id": row_id,
        **dict(zip(schemas.SOURCE_COLUMNS, values)),
        "reported_at": reported,
    }


_CARDIOLOGY = {"specialty": "cardiology"}
_CRESTOR = {"drug": "Crestor", "kind": "generic"}

# Four prescribers over four years, covering a tie, a gap year, a lapse and a reactivation.
MULTI_YEAR_CLAIMS = [
    make_claim(1, 1, year=2019, claims=40, cost=400, **_CARDIOLOGY),
    make_claim(2, 1, year=2020, claims=30, cost=300),
    make_claim(3, 1, year=2021, claims=30, cost=500),
    make_claim(4, 1, year=2022, claims=20, cost=200),
    make_claim(5, 1, year=2022, claims=50, cost=100, **_CRESTOR),
    make_claim(6, 2, year=2019, claims=40, cost=300, **_CRESTOR, **_CARDIOLOGY),
    make_claim(7, 2, year=2021, claims=30, cost=50),
    make_claim(8, 3, year=2019, claims=2, cost=20, state="TX"),
    make_claim(9, 4, year=2019, claims=2, cost=20, state="TX", kind="generic"),
    make_claim(10, 4, year=2022, claims=1, cost=5, state="TX", drug="Eliquis"),
]


def make_correction(change_id, change_type, day, row: dict | int) -> dict:
    """Build a correction dated ``day`` of January 2024, from a full row or just a ``row_id``."""
    payload = row if isinstance(row, dict) else {"row_id": row}
    changed_at = datetime(2024, 1, day)
    return {
        **payload,
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
    }


def make_visit(visit_id, npi, year, rep_id=1) -> dict:
    """Build a visit timestamped at the last microsecond of ``year``."""
    visited_at = datetime(year, 12, 31, 23, 59, 59, 999_999)
    return {
        "visit_id": visit_id,
        "npi": npi,
        "rep_id": rep_id,
        "visited_at": visited_at,
    }


def make_holdout(holdout_id, npi, year) -> dict:
    return {"holdout_id": holdout_id, "npi": npi, "year": year}


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    fields = (field.split() for field in _SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_tables(folder: str | Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in _SCHEMAS
    }


def write_data_dir(
    folder: Path, raw_claims: Sequence[dict] = (), **tables: Sequence[dict]
) -> str:
    """Write all input tables. Omitted rule tables use the starter rules; others are empty."""
    rows_by_table = {**_RULE_TABLES, "raw_claims": raw_claims, **tables}
    for name in _SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, ()))
    return str(folder)


def write_edge_case_data_dir(folder: Path, base_dir: Path) -> str:
    """Copy a data directory and add edge-case claims, corrections, visits, holdouts and file lines."""
    tables = read_tables(base_dir)
    drug = tables["drug_catalog"][0]["drug_name"]
    row_ids = count(-3)

    def add_claim(npi, **overrides) -> None:
        tables["raw_claims"].append(
            make_claim(next(row_ids), npi, **{"drug": drug, **overrides})
        )

    for npi in (-5, 0, 2**62):
        add_claim(
            npi, last=None, first=None, state=None, drug=None, kind=None, patients=None
        )
    add_claim(0, last="", first="", state="", drug="", specialty="", kind="")
    add_claim(0, last='A "B", C\\\r\n D ', state=" ca", drug=" ", specialty="\xa0\t")
    add_claim(1, specialty="　cARDIOLOGIST ", drug=f"\x85{drug.upper()}\n")
    add_claim(2, specialty=None, drug=drug.swapcase())
    add_claim(3, specialty=None, drug=f"{drug} ")
    add_claim(4, specialty="unknown", drug="o'neil 5fu/b12x-ÉTÉ", flag=" #")
    for year in (-40, 1900, 2020, 2023, 9999):
        add_claim(5, year=year, claims=50, cost=90_000.5)
    for npi in range(100, 260):
        add_claim(npi, claims=120, cost=7000.0)
    add_claim(6, claims=3, year=2019, cost=2_000_250.0)
    add_claim(6, claims=157, year=2019, kind="Brand", cost=0.5)
    for npi, (before, after) in {
        7: (95, 105),
        8: (105, 95),
        9: (799, 801),
        10: (63, 65),
    }.items():
        add_claim(npi, claims=before, year=2020)
        add_claim(npi, claims=after, year=2021, kind="generic")
    for year, brand_claims in ((2020, 1), (2021, 4)):
        add_claim(11, year=year, claims=brand_claims)
        add_claim(11, year=year, claims=12 - brand_claims, kind="generic")
    add_claim(12, claims=4 * 10**9, cost=9.87654321e9, year=2021, patients=-3)
    add_claim(12, claims=5 * 10**9, cost=0.01, kind="generic")
    for cost in (float("nan"), None, 0.0, -0.0, -1.0):
        add_claim(13, cost=cost)
    add_claim(None, last=" doe\xa0", first="jo", state="ca")
    add_claim(None, last="", country=None, flag="#", claims=None, cost=None)
    for timestamp in (
        "2020-12-31T23:59:59.999999",
        "2021-01-01",
        "2023-01-01",
        "2023-03-12T02:30",
    ):
        add_claim(14, reported=datetime.fromisoformat(timestamp), last=timestamp)

    tables["claim_corrections"] += [
        make_correction(
            -1, "upsert", 2, make_claim(0, 77, year=2021, cost=float("nan"))
        ),
        make_correction(-2, "delete", 2, 0),
        make_correction(-3, "delete", 9, 1),
        make_correction(-4, "upsert", 1, make_claim(1, 78)),
        make_correction(-5, "upsert", 1, make_claim(2, 79, year=None)),
        make_correction(-6, "delete", 1, 10**15),
        *[
            make_correction(
                -7, "upsert", 2, make_claim(10**15, 80, year=2021, state="GU")
            )
        ]
        * 3,
        make_correction(-8, "DELETE", 1, 3),
    ]
    tables["visits"] += [
        make_visit(-1, 5, 1901),
        *[make_visit(-2, None, 2030)] * 2,
        make_visit(-3, 6, 1800),
    ]
    tables["outreach_holdouts"] += [
        make_holdout(-1, 5, 1901),
        make_holdout(-2, 5, 1901),
        make_holdout(-3, 6, -99),
    ]
    valid_line = "1,DOE,JO,CA,US,NP,Lipitor,brand,2022,3,3,9.50,90,2,"
    edge_values = [
        "",
        '""',
        '"',
        '"a""b,c"',
        'a"b',
        '"a"b',
        "-0",
        "007",
        "7.0",
        "7.00",
        "7.",
        "1e3",
    ]
    edge_values += [
        "+7",
        " 7",
        "7\n",
        "NaN",
        '"NaN"',
        "٧",
        str(2**31),
        str(2**63),
        str(-(2**63)),
    ]
    lines = [None, "", " ", "npi,", '"npi",x', "," * 14, valid_line + ","]
    for index in (0, 1, 8, 11, 14):
        fields = valid_line.split(",")
        lines += [
            ",".join([*fields[:index], value, *fields[index + 1 :]])
            for value in edge_values
        ]
    tables["claim_file_lines"] += [
        {"line_id": line_id, "file_name": "odd.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return write_data_dir(folder, **tables)

"""Schemas for the drive-test files and the broadband releases."""

from collections.abc import Mapping
from dataclasses import dataclass

# Maps column names to Spark SQL types, in file order.
ColumnTypes = Mapping[str, str]


def to_ddl(layout: ColumnTypes) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in layout.items()
    )


OPERATORS = ("3uk", "ee", "o2", "vf")

# Measures the scanner logs for each operator's strongest cell, with their declared types for 3uk, ee, o2 and vf.
MEASURE_TYPES = {
    "pci": ("int", "int", "int", "int"),
    "rssi": ("double", "double", "double", "double"),
    "ssb_idx": ("int", "int", "int", "int"),
    "sinr": ("string", "double", "string", "string"),
    "rsrp": ("string", "double", "string", "string"),
    "rsrq": ("string", "double", "string", "string"),
    "arfcn": ("int", "int", "int", "int"),
    "add_plmn": ("string", "string", "string", "string"),
    "mcc": ("string", "int", "string", "int"),
    "mnc": ("string", "int", "string", "int"),
    "nr_mode": ("string", "string", "string", "string"),
}

COORDINATES = ("latitude", "longitude")
MONTH = "month_year"
# Deduplication key: rows that match on these columns are duplicates of the same reading.
READING_KEY = ("source_file", "rnum")
# Lineage columns, which are not present in the raw scanner files.
PROVENANCE_COLUMNS = ("source_file", "delivered_at")
# Minimum usable RSRP and the RSSI range a scanner can report, in dBm.
GOOD_RSRP = -105.0
RSSI_RANGE = (-150.0, 0.0)
# Control totals are rounded because floating-point summation order is non-deterministic.
SUM_DECIMALS = 6


def measure_column(measure: str, operator: str) -> str:
    """Return the column name for an operator's measure."""
    return f"{measure}_top1_{operator}"


def measure_columns(*measures: str) -> list[str]:
    """Return the column names for the given measures across all operators, ordered by operator."""
    return [
        measure_column(measure, operator)
        for operator in OPERATORS
        for measure in measures
    ]


SCANNER_FILE_SCHEMA: ColumnTypes = {
    "latitude": "double",
    "longitude": "double",
    "month_year": "string",
    "hour_ref": "int",
    "rnum": "int",
    **{
        measure_column(measure, operator): types[index]
        for index, operator in enumerate(OPERATORS)
        for measure, types in MEASURE_TYPES.items()
    },
}
# Schema of the table that unions all scanner files.
READINGS_TABLE_SCHEMA: ColumnTypes = {
    "source_file": "string",
    **SCANNER_FILE_SCHEMA,
    "rnum": "bigint",
    "delivered_at": "timestamp",
}

COVERAGE_FILE_SCHEMA: ColumnTypes = {
    "postcode": "string",
    "postcode_space": "string",
    "premises": "bigint",
    "superfast_pct": "double",
    "gigabit_pct": "double",
    "full_fibre_pct": "double",
    "below_10mbit_pct": "double",
    "remarks": "string",
}

DISTRICT_CODE = "local_authority_district_ons_code"
DISTRICT_NAME = "local_authority_district_ons"
STATUS = "subsidy_control_status"
FLAGS = ("current_gigabit", "future_gigabit", "bduk_gis", "bduk_vouchers", "bduk_hubs")
PROGRAMMES = ("gis", "vouchers", "superfast", "hubs")

# The published subsidy statuses and their count columns. "White" premises are eligible for subsidy.
WHITE_STATUS = "Gigabit White"
STATUS_COLUMNS = {
    "Gigabit Grey/Black": "gigabit_gb",
    "Gigabit Under Review": "gigabit_ur",
    WHITE_STATUS: "gigabit_white",
}

SUBSIDY_FILE_SCHEMA: ColumnTypes = {
    "uprn": "bigint",
    "postcode": "string",
    "local_authority_district": "string",
    "lot_name": "string",
    STATUS: "string",
}


@dataclass(frozen=True)
class Release:
    """A release of the premises data and its release-specific column names."""

    label: str
    dataset: str
    coverage_date: str
    # Maps each published list column to the supplier or contract column it aggregates.
    name_lists: Mapping[str, str]

    @property
    def layout(self) -> ColumnTypes:
        """The schema of the release's CSV files."""
        return {
            "uprn": "bigint",
            **dict.fromkeys(
                ("postcode", DISTRICT_CODE, DISTRICT_NAME, STATUS), "string"
            ),
            self.coverage_date: "date",
            **dict.fromkeys(FLAGS, "boolean"),
            **dict.fromkeys(self.name_lists.values(), "string"),
            "row_no": "bigint",
        }


RELEASE_2024 = Release(
    label="2024-09",
    dataset="premises_2024",
    coverage_date="gis_final_coverage_date",
    name_lists={"suppliers": "supplier", "contracts": "contract_name"},
)
RELEASE_2025 = Release(
    label="2025-01",
    dataset="premises_2025",
    coverage_date="bduk_gis_final_coverage_date",
    name_lists={
        f"{programme}_{output_column}": f"bduk_{programme}_{source_column}"
        for programme in PROGRAMMES
        for output_column, source_column in RELEASE_2024.name_lists.items()
    },
)

"""Column layouts for every file that the jobs read or write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from reqsync.task_files import register_module_by_value

CSV = "csv"
XLSX = "xlsx"
UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
ZIP_SIGNATURE = bytes.fromhex("504B0304")


class FileRejectedError(Exception):
    """Raised when a file is rejected and yields no records. The message is its `verdict` value."""


@dataclass(frozen=True)
class Layout:
    """Schema and parsing options for an input file.

    With `headers`, each column maps to the first of its candidate headers present in the file, and
    a file missing a `required` column is rejected. Otherwise, `positions` names the columns from
    left to right, and a header with a different column count is rejected. Columns are strings,
    except for `numbers` and `timestamps`, which are populated only from numeric cells. Numeric
    cells in `dates` columns are read as yyyy-MM-dd. CSV is decoded with the first of `encodings`
    that is valid for the entire file.

    With `date_cells`, the workbook's number formats and date system are applied: a date-formatted
    cell in any string column is read as yyyy-MM-dd, followed by the time if it has one.
    """

    formats: tuple[str, ...]
    headers: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    positions: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    banner_rows: int = 0
    encodings: tuple[str, ...] = (UTF_8,)
    sheet: str | None = None
    date_cells: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.positions or tuple(self.headers)

    @property
    def typed_columns(self) -> tuple[str, ...]:
        return self.numbers + self.timestamps + self.dates

    def format_of(self, leading_bytes: bytes) -> str:
        """Return the file format. If both are allowed, detect it by magic bytes, not extension."""
        if len(self.formats) == 1:
            return self.formats[0]
        return XLSX if leading_bytes.startswith(ZIP_SIGNATURE) else CSV

    def places(self, header: Sequence[str | None]) -> list[int | None]:
        """Return the 0-based index of each column in `header`, or None for a missing column."""
        if self.positions:
            if len(header) != len(self.positions):
                raise FileRejectedError("wrong_columns")
            return list(range(len(header)))
        column_indices = {
            column: next(
                (header.index(name) for name in candidates if name in header), None
            )
            for column, candidates in self.headers.items()
        }
        if any(column_indices[column] is None for column in self.required):
            raise FileRejectedError("wrong_columns")
        return list(column_indices.values())


# Metadata columns that identify a feed row's run and arrival time.
DELIVERY_COLUMNS = ("export_date", "received_at")

# Maps each job to its source feed.
FEED_OF_JOB = {"a": "a", "b": "b", "b0": "b", "c": "c"}

# The column that holds the requisition key in each feed.
KEY_COLUMNS = {"a": "job_req_id", "b": "requisition_number", "c": "job_requisition_id"}

FEED_A_HEADERS = {
    "job_req_id": ("Job Req ID",),
    "job_region": ("Region",),
    "external_title": ("External Title",),
    "hiring_manager_comment": ("Hiring Manager Comment",),
    "job_location": ("Location",),
    "local_pay_grade": ("Local Pay Grade",),
    "salary_range": ("Salary Range",),
    "hiring_manager": ("Hiring Manager",),
    "requisition_status": ("Requisition Status",),
    "recruiter": ("Recruiter",),
}

FEED_B_COLUMNS = (
    "requisition_title",
    "requisition_number",
    "job_requisition_id",
    "pipeline_requisition_id",
    "pipeline_requisition_number",
    "recruiting_type",
    "requisition_type",
    "recruiter",
    "hiring_manager_first_name",
    "hiring_manager_last_name",
    "requisition_creation_date",
    "creation_date",
    "job_requisition_open_date",
    "last_update_date",
    "filled_date",
    "current_phase",
    "current_state",
    "budgeted_start_month",
    "classification",
    "full_time_part_time",
    "initiative_program",
    "initiative_program_description",
    "job_shift",
    "job_type",
    "open_date",
    "per_diem",
    "regular_or_temporary",
    "shift_times",
    "weekly_hours",
    "job_shift_1",
    "position_id",
    "position_number",
    "business_unit",
    "department_name",
    "job_code",
    "job_description",
    "job_family",
    "management_level",
    "number_of_job_requisitions",
    "grade_code",
    "salary_grade",
    "department_id",
    "legal_employer_name",
    "grade_description",
)

FEED_C_COLUMNS = (
    "job_requisition_id",
    "job_requisition",
    "recruiting_start_date",
    "job_code",
    "job_code_1",
    "job_class",
    "recruiter",
    "hiring_manager",
    "supervisory_organization",
    "compensation_grade",
    "all_candidates_for_job_requisition",
    "candidate_id",
    "candidate",
    "job_application_source",
    "job_application",
    "application_date",
    "hire_date",
    "job_requisition_status",
    "offer_event",
    "offer_accepted_date",
    "candidate_stage",
    "internal_external",
    "offer_declined_date",
    "disposition",
)

EXPORTS = {
    "a": Layout((CSV,), FEED_A_HEADERS, required=tuple(FEED_A_HEADERS), banner_rows=2),
    "b": Layout((XLSX,), positions=FEED_B_COLUMNS, timestamps=("creation_date",)),
    "c": Layout((XLSX,), positions=FEED_C_COLUMNS, banner_rows=4),
}

LEDGER_EXPORT = Layout(
    (CSV, XLSX),
    {
        "client_req_number": ("Client Req Number",),
        "job_name": ("Job Name",),
        "job_owner": ("Job Owner",),
    },
    encodings=(LATIN_1,),
)

BAND_WORKBOOK = Layout(
    (XLSX,),
    {
        "sg": ("SG",),
        "sg_number": ("SG",),
        "min_pay": ("MIN",),
        "mid_pay": ("MID",),
        "max_pay": ("MAX",),
    },
    numbers=("sg_number", "min_pay", "mid_pay", "max_pay"),
    sheet="Main",
)


def _build_sheet_layout(
    file_format: str, sheet_name: str | None = None, **headers: str
) -> Layout:
    header_mapping = {column: (header,) for column, header in headers.items()}
    return Layout(
        (file_format,), header_mapping, required=tuple(headers), sheet=sheet_name
    )


# Manually maintained lookup sheets, as (identifying file name substring, layout) pairs.
LOOKUP_SHEETS = {
    "bands_b": (
        "Salary Grades",
        _build_sheet_layout(
            XLSX, "Main", grade="SG", min_pay="MIN", mid_pay="MID", max_pay="MAX"
        ),
    ),
    "bands_c": (
        "Hourly Rates",
        _build_sheet_layout(
            CSV,
            grade="Compensation Grade",
            job_class_id="Job Class ID",
            min_pay="MIN",
            mid_pay="MID",
            max_pay="MAX",
            flsa="FLSA",
        ),
    ),
    "employees": (
        "Employee IDs",
        _build_sheet_layout(
            XLSX,
            employee_id="Employee ID",
            first_name="FirstName",
            last_name="LastName",
        ),
    ),
    "coach_map": (
        "Coach Map",
        _build_sheet_layout(
            XLSX, full_name="Full Name", feed_name="Feed Name", coach="Coach"
        ),
    ),
}

# Review file columns that reviewers can edit and the load jobs read.
REVIEW_CELLS = (
    "client_req_number",
    "job_name",
    "record_owner",
    "contact",
    "hiring_manager",
    "coach",
    "department_number",
    "department_name",
    "position_number",
    "flsa",
    "fte",
    "budgeted_start_date",
    "pay_grade",
    "job_family",
    "project",
    "state_area",
    "regional_area",
    "salary_low",
    "salary_high",
    "record_type",
)

BATCH_A_COLUMNS = (
    "company",
    "department_number",
    "client_req_number",
    "job_name",
    "record_owner",
    "contact",
    "account_manager",
    "customer_agreement",
    "regional_area",
    "state_area",
    "flsa",
    "pay_grade",
    "salary_high",
    "hiring_manager",
    "record_type",
    "coach",
)

BATCH_B_COLUMNS = (
    "requisition_number",
    "position_number",
    "job_owner",
    "job_name",
    "department_number",
    "department_name",
    "flsa",
    "shift_information",
    "creation_date",
    "budgeted_start_date",
    "hiring_manager",
    "salary_grade",
    "client_req_number",
    "account_manager",
    "customer_agreement",
    "project",
    "state_area",
    "regional_area",
    "company",
    "pay_grade",
    "record_type",
    "fte",
    "salary_low",
    "salary_high",
    "coach",
)

RETIRED_BATCH_B_COLUMNS = (
    "requisition_number",
    "position_number",
    "job_owner",
    "job_name",
    "department_number",
    "department_name",
    "flsa",
    "shift_information",
    "creation_date",
    "budgeted_start_date",
    "hiring_manager",
    "client_req_number",
    "account_manager",
    "customer_agreement",
    "project",
    "state_area",
    "regional_area",
    "company",
    "pay_grade",
    "fte",
    "employee_id",
    "salary_low",
    "salary_high",
    "coach",
    "record_type",
)

BATCH_C_COLUMNS = (
    "client_req_number",
    "job_name",
    "record_owner",
    "contact",
    "pay_grade",
    "job_family",
    "department_number",
    "job_class_id",
    "account_manager",
    "customer_agreement",
    "company",
    "regional_area",
    "state_area",
    "salary_high",
    "flsa",
    "hiring_manager",
    "record_type",
    "coach",
)

# Maximum number of rows in a worksheet, excluding the header.
MAX_SHEET_ROWS = 1_048_575

# Display headers that are not simply the column's name in title case.
IRREGULAR_HEADERS = {
    "employee_id": "Emp ID",
    "flsa": "FLSA",
    "fte": "FTE",
    "job_class_id": "Job Class ID",
    "state_area": "State/Area",
}


def display_header(column: str) -> str:
    """Return the header used for a column in review files."""
    return IRREGULAR_HEADERS.get(column, column.replace("_", " ").title())


REVIEW_FILE = Layout(
    (CSV, XLSX),
    {column: (display_header(column),) for column in REVIEW_CELLS}
    | {"record_owner": ("Record Owner", "Job Owner")},
)

# Spreadsheet programs save CSV as Latin-1 and convert re-entered dates to numeric cells.
SAVED_REVIEW_FILE = replace(
    REVIEW_FILE, encodings=(UTF_8, LATIN_1), dates=("budgeted_start_date",)
)

register_module_by_value(__name__)

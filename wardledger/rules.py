"""Hospital source system codes and report labels."""

from dataclasses import dataclass
from datetime import date

# Sentinel dates that the source uses for values that are not yet set.
UNSET_DAY = date(1, 1, 1)
SENTINEL_DAYS = (UNSET_DAY, date(2001, 1, 1))

# Codes in the source tables.
NO_ID = 0
YES = 1
NOT_CANCELLED = 0
OUTPATIENT_TYPE = 1
INPATIENT_TYPE = 2
MALE_CODE = 1
FEMALE_CODE = 2
INSURED_PATIENT_CODE = 1
INSURED_LINE_CODE = 3
DRUG_GROUPS = (7, 8)
SERVICE_RECEIPT_TYPE = 1
EXCLUDED_CHART_STATUS = 0
EXCLUDED_DISCHARGE_TYPE = 7

# Strings that identify test records and routine health checks.
TEST_PATIENT_MARKER = "TEST"
HEALTH_CHECK_GROUP = "Khám sức khỏe"
HEALTH_CHECK_DIAGNOSIS = "Z00.0-Khám sức khỏe tổng quát"

# Labels printed in the reports.
OUTPATIENT = "Ngoại trú"
INPATIENT = "Nội trú"
MALE = "Nam"
FEMALE = "Nữ"
INSURED = "BH"
SELF_PAYING = "DV"
PAID = "Đã nộp"
UNPAID = "Chưa nộp"
DRUG = "THUOC"
PRESCRIBED_DRUG = "THUOCKEDON"
PROCEDURE = "DVKT"
RETAIL_VISIT = "THUOCLE"
CHECKED_IN_VISIT = "KCB"
DIRECT_VISIT = "DTB"
WALK_IN = "Tự đến"
WALK_IN_UPPERCASE = "TỰ ĐẾN"
SURGERY = "Phẫu thuật"
SURGICAL_UNIT = "Ngoại phẫu"
DIGESTIVE = "Tiêu hóa"
GENERAL = "Đa Khoa"

# Service codes of the operations that make an encounter a surgery case.
SURGERY_CODES = (
    "10.0411.0584.2",
    "10.0549.0494",
    "10.0555.0494",
    "12.0319.1190",
    "12.0320.1190",
    "13.0115.0650",
    "15.0151.2036",
    "27.0187.2039",
    "27.0273.0473",
    "DV_0306",
    "DV_0310",
    "DV_0313",
    "DV_0314",
    "DV_0318",
    "DV_0322",
    "DV_0336",
)


@dataclass(frozen=True)
class SpecialtyRules:
    """Rules for classifying encounters by specialty. Pass a modified copy when units or codes change."""

    surgery_codes: tuple[str, ...] = SURGERY_CODES
    surgical_unit_subgroup: int = 100049
    surgical_unit_opened: date = date(2025, 7, 1)
    digestive_rooms: tuple[int, ...] = (65, 110, 270, 271, 272)


SPECIALTY_RULES = SpecialtyRules()

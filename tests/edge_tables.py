"""Small test tables in which nearly every row is an edge case.

All patients, members and texts are synthetic, and many lines are deliberately malformed.
"""

from datetime import UTC, datetime
from math import inf, nan

from tests.support import day

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
BEFORE_MIDNIGHT = datetime(2025, 3, 1, 23, 59, 59, 999999, tzinfo=UTC)
MIDNIGHT = datetime(2025, 3, 2, tzinfo=UTC)
BIG_ID = 2**40

PATIENT_EVENTS = [
    # Alive. The latest event has a null value but still sets the index date; the window bounds are days -2000 and 0.
    (1, "LAB1", "no value", day(0), None),
    (1, "DIAG9", 'comma, "quote" and \\', day(0), 1.0),
    (1, "DIAG9", 'comma, "quote" and \\', day(0), 1.0),
    (1, "DIAG10", "two\nlines", day(-2000), 1.0),
    (1, "DRUG1", "a day too old", day(-2001), 1.0),
    (1, "LAB1", None, day(-5), 2.5),
    (1, "LAB1", None, day(-6), nan),
    (1, "LAB1", None, day(-6), -inf),
    (1, "DRUG0", "its largest sum is zero", day(-1), 0.0),
    (1, "DRUG5", "all its sums are negative", day(-1), -2.0),
    (1, None, "no code", day(-1), 1.0),
    (1, "", "empty code", day(-1), 1.0),
    # Deceased on day 30 according to the earlier of two death dates, so the index date is day 0.
    (2, "DIAG9", "on the index date", day(0), 1.0),
    (2, "DIAG9", "after the index date", day(1), 1.0),
    (2, "DRUG1", "after death", day(45), 1.0),
    (2, "DRUG1", "a sixteenth of the maximum", day(-3), 1.0),
    (2, "diag9", "another code", day(-3), 1.0),
    (2, "DIAG9 ", "another code", day(-3), 1.0),
    (2, "PROC1", "another kind", day(-3), 1.0),
    (2, "DRUG5", None, day(-3), -8.0),
    (2, "LAB1", "µ", day(-3), -1.5),
    (2, "LAB2", None, None, 7.0),
    (3, "LAB1", "dead on an unknown day", day(0), 4.0),
    (4, "LAB1", "never dated", None, 4.0),
    (BIG_ID, "DRUG1", None, day(500), 16.0),
    (BIG_ID, "LAB2", None, day(500), 0.0),
    (BIG_ID, "LABé", None, day(499), 3.0),
    # A lab test with eleven patients meets the imputation threshold; one with ten does not.
    *(
        (patient_id, "LAB11", None, day(patient_id), patient_id / 4)
        for patient_id in range(100, 111)
    ),
    *(
        (patient_id, "LAB10", None, day(patient_id), 5.0)
        for patient_id in range(100, 110)
    ),
]

MORTALITY = [
    *((2, death_date, 1) for death_date in (day(40), day(30), day(30), None)),
    (3, None, 1),
    (5, day(9), 1),
    (100, day(200), 1),
]

HOLDOUT_EVENTS = [
    (10, "LAB1", None, None, 2.0),
    (10, "LAB1", None, day(0), 3.0),
    (10, "DRUG1", None, day(0), 40.0),
    (10, "DRUG0", None, day(0), 1.0),
    (11, "LAB1", None, day(0), -1.0),
    (11, "DIAG9", None, day(0), 0.0),
    (11, "DIAG77", None, day(0), 1.0),
    (12, "DIAG10", None, day(0), inf),
    (13, "NEW", None, day(0), 1.0),
]

EVENT_FEATURE_MAP = [
    (7, "DIAG9"),
    (0, "DIAG10"),
    (3, "DRUG1"),
    (2, "LAB1"),
    (4, "DRUG0"),
    (5, "DRUG5"),
    (9, "DIAG77"),
    (6, "LAB11"),
]

FEED_LINES = [
    "patient_id,event_id,event_description,timestamp,value",
    "",
    "1,DIAG9,moves the window on,3000-01-04,1.0",
    '"1","LAB1","a, ""b""","2999-12-31","+5e-1"',
    "2,DRUG1,backdated,2999-06-01,1",
    "2,DRUG1,backdated,2999-06-01,1",
    "77, lab9 , é ,3000-02-28,.5",
    '78,"",,,',
    "999999999999999999,A,longest id,,1.",
    "9999999999999999999,A,id too long,,1",
    " 1,A,padded id,,1",
    "-1,A,signed id,,1",
    "١,A,not ASCII,,1",
    ",A,no id,bad,bad",
    "1,A,not a leap year,3000-02-29,1",
    "1,A,short date,3000-2-3,1",
    "1,A,bad value,3000-01-01,NaN",
    "1,A,bad value,,1e999",
    "1,A,bad value,,1d",
    "1,A,bad value,,1 ",
    "1,A,unquoted, comma,3000-01-01,1",
    '1,A,"cut off',
    '1,A,stray " quote,,1',
    '1,A,"text"after,,1',
    " ",
]

EVENT_FEED = [
    (line_no, line_no // 10, NOON, line) for line_no, line in enumerate(FEED_LINES)
]
EVENT_FEED += [EVENT_FEED[2], EVENT_FEED[2], EVENT_FEED[-1]]

VALID_LINES = [
    "1 0:1 5:0.5",
    "0 5:0.5",
    "0 5:0.5",
    "1 5:0.5",
    "+1",
    "-0.0 ",
    " \t1.0\t 007:-2.5e-1  3189:0 \t",
    "0e5 1:.5 2:3.",
    "1 0:1e6",
    "0 0:-1e6",
    "1 100:1",
]

INVALID_LINES = [
    "",
    " \t ",
    "2 1:1",
    "-1 1:1",
    "yes",
    "1:1",
    "1 1:",
    "1 :1",
    "1 1",
    "1 1:1:1",
    "1 1:nan",
    "1 1:1e999",
    "1 -1:1",
    "1 1:1 # note",
    "1 2:1 1:1",
    "1 2:1 02:1",
    "1 3190:1",
    "1 299135:1",
    "1 4000:1 5:1",
    "1 1:1 99999999999999999998:1 99999999999999999999:1",
    "1 99999999999999999999:1 099999999999999999998:1",
]

SAMPLE_LINES = [
    (
        1000 * file_no + 3 * line_index,
        file_name,
        (NOON, BEFORE_MIDNIGHT, MIDNIGHT, None)[line_index % 4],
        line,
    )
    for file_no, file_name in enumerate(
        ["train", "validate", "wide_train", "wide_test"]
    )
    for line_index, line in enumerate(VALID_LINES + INVALID_LINES)
][::-1]

MODEL_WEIGHTS = [
    (1, 0, 2.0),
    (1, 5, -1.0),
    (1, 7, 0.3),
    (4, 5, 1.5),
    (4, 2, -0.25),
    (4, 3, 0.1),
    (BIG_ID, 3000, -1.0),
]

EARLY = "2020-01-01T10:00:00Z"
LATE = "2021-01-01T10:00:00+01:00"

ENCOUNTERS = [
    ("E1", "No_Drugs", EARLY, 'comma, "quote"\nand a second line ✓'),
    ("E1", "No_Drugs", EARLY, 'comma, "quote"\nand a second line ✓'),
    ("E1", " no_drugs ", "2020-01-01T05:30:00-05", "  padded \\"),
    ("E2", "insulin_only", "2020-02-30T10:00:00Z", ""),
    ("E3", "tablets_first", "2020-01-01", None),
    ("E4", "same_instant", "2020-01-01T24:00:00Z", None),
    ("E5", "unknown_time", None, None),
    ("E6", "both_types", "", "😀"),
    ("E7", "MIXED_GLUCOSE", "2020-01-01T10:00:00", None),
    ("E8", "related", "2020-01-01T10:00:00+0100", None),
    ("E9", "ÉMILE", " " + EARLY, None),
    ("E10", "high_glucose", EARLY, None),
    ("E11", "high_hba1c", EARLY, None),
    ("E12", "  ", EARLY, None),
    ("E13", None, EARLY, None),
]

ENCOUNTER_DX = [
    *(
        (encounter_id, "250.00")
        for encounter_id in (
            "E1",
            "E1",
            "E2",
            "E3",
            "E4",
            "E5",
            "E6",
            "E12",
            "e7",
            "E0",
        )
    ),
    ("E6", "250.01"),
    ("E7", "250.30"),
    ("E7", " "),
    ("E8", "v77.1 "),
    ("E10", None),
    ("E11", "250.30"),
]

MEDICATION_ORDERS = [
    ("R1", "insulin_only", "LANTUS", "10 U", None),
    ("R2", "tablets_first", "Metformin ", "1,000 mg", "2020-01-01T10:30:00+01:00"),
    ("R2", "tablets_first", "Metformin ", "1,000 mg", "2020-01-01T10:30:00+01:00"),
    ("R3", "tablets_first", "lantus", None, EARLY),
    ("R4", "same_instant", "lantus", None, EARLY),
    ("R4", "same_instant", "metformin", None, "2020-01-01T05:00:00-05"),
    ("R5", "unknown_time", "lantus", None, "not recorded"),
    ("R5", "unknown_time", "metformin", None, EARLY),
    ("R6", "no_visit", "Glucose", None, LATE),
    ("R7", "no_visit", "", None, LATE),
    ("R8", "", "metformin", None, LATE),
]

LAB_RESULTS = [
    ("L1", "mixed_glucose", LATE, "Glucose", "109.99", "mg/dL"),
    ("L1", "mixed_glucose", LATE, "glucose", "110", "mg/dL"),
    ("L1", "mixed_glucose", "", "glucose", " 1,234.5 ", None),
    ("L2", "related", EARLY, "glucose, serum", "90", None),
    ("L3", "émile", EARLY, "urine glucose", "500", None),
    ("L3", "émile", EARLY, "urine glucose", "500", None),
    ("L4", "high_glucose", EARLY, "Fasting Blood Glucose", "2e2", None),
    *(
        ("L4", "high_glucose", EARLY, "glucose", raw_value, None)
        for raw_value in ("<5", "NaN", "", None, "5 mg", "1e999", "1 0")
    ),
    ("L5", "high_hba1c", EARLY, "glucose", "80", None),
    ("L5", "high_hba1c", None, "HbA1c", "6", "%"),
    ("L6", "no_visit", EARLY, "glucose", "-0.5", None),
    ("L6", "no_visit", EARLY, "always zero", "0", None),
    ("L6", "no_visit", EARLY, None, "3", None),
    ("L7", None, EARLY, "glucose", "3", None),
]

CODE_LISTS = [
    ("t1_dx", "250.01"),
    ("t2_dx", "250.00"),
    ("t2_dx", "250.3"),
    ("related_dx", "V77.1"),
    ("t1_med", "lantus"),
    ("t2_med", "metformin "),
    ("t2_med", "METFORMIN"),
    ("dx_allow", "250.00"),
    ("dx_allow", "250.00"),
    ("dx_allow", ""),
    ("dx_allow", "lantus"),
    ("med_allow", "glucose"),
    ("med_allow", "metformin"),
    ("lab_allow", "Glucose"),
    ("lab_allow", "always zero"),
    ("lab_allow", "unused"),
    ("unknown_list", "glucose"),
]

TABLES = {
    "patient_events": PATIENT_EVENTS,
    "mortality": MORTALITY,
    "holdout_events": HOLDOUT_EVENTS,
    "event_feature_map": EVENT_FEATURE_MAP,
    "event_feed": EVENT_FEED,
    "sample_lines": SAMPLE_LINES,
    "model_weights": MODEL_WEIGHTS,
    "encounters": ENCOUNTERS,
    "encounter_dx": ENCOUNTER_DX,
    "medication_orders": MEDICATION_ORDERS,
    "lab_results": LAB_RESULTS,
    "code_lists": CODE_LISTS,
}

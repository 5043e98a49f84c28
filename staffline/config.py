"""Business constants of the HR reports.

The codes, labels and lookup names below are the values the source HR system
stores; they must match the data exactly, so they are kept here verbatim and
in one place. Change them only if the upstream system changes.
"""

from __future__ import annotations

import datetime as dt

# Standard run dates used by the packaged jobs in ``staffline.jobs`` when the
# caller gives none. Production callers pass their own ``as_of`` / ``now``.
STATEMENT_AS_OF = dt.date(2026, 12, 15)
EARLIER_STATEMENT = dt.date(2026, 11, 15)
REFRESH_NOW = dt.datetime(2027, 1, 10, 0, 0, 0)

# Validity intervals: both ends inclusive; this date means "open-ended".
OPEN_END = dt.date(4000, 1, 1)
# End of the last market-price interval (the day before the open end).
LAST_QUOTE_END = dt.date(3999, 12, 31)

# --- assignments -----------------------------------------------------------
TERMINATED_STATUS = 3  # assignment_status_type_id of a terminated assignment
TERMINATED_STATUS_NAME = "Назнач. прекращ."  # its display name
DEFAULT_GROUP_PRIORITY = 100  # priority of a business group without one
NO_DATA_LABEL = "Нет данных"  # "no data" label for missing attributes
MAIN_FLAG_YES = "Y"
MAIN_FLAG_NO = "N"
LABOUR_CONTRACT_CATEGORY = "TD"  # attribute_category of a labour contract
CONTRACT_TEXT_DATE_FORMAT = "yyyy/MM/dd HH:mm:ss"  # signed_date_text layout
CONTRACT_LABEL_NUMBER_PREFIX = "№ "  # label: "№ <number> от <DD.MM.YYYY>"
CONTRACT_LABEL_DATE_PREFIX = " от "
CONTRACT_LABEL_DATE_FORMAT = "dd.MM.yyyy"

# --- code table lookup types -----------------------------------------------
LOOKUP_GROUP_PRIORITY = "XXBUD_BG_PRIORITY"
LOOKUP_EXCLUSION = "STATEMENT_EXCLUSION"
EXCLUSION_SCOPE_ALL = "all"
# Payroll element classification: lookup type -> payment type.
PAYMENT_TYPE_LOOKUPS = {
    "REP_STAFFCABINET_V_BONUS": "bonus",
    "REP_STAFFCABINET_V_OTHER": "other",
    "REP_STAFFCABINET_V_PIECERATE": "piecerate",
}
LOOKUP_GRANT_PRICE = "XXHR_O_GRANT_PRICE"
LOOKUP_CLASS_CODES = "XXHR_O_CLASS_CODES"
LOOKUP_EQUITY_ENTITIES = "XXHR_O_ENTITYES"
MARKET_PRICED_CLASS_ATTRIBUTE = "202"  # attribute1 of market-priced classes

# --- payroll ----------------------------------------------------------------
BONUS_ELEMENT_GROUP = "Budgetary Control Bonus"
EXCLUDED_TAX_CODE = "A"

# --- currency ---------------------------------------------------------------
DEFAULT_RATE_TYPE = "Курс ЦБ РФ"  # central-bank rate, the default rate type
SHARE_PRICE_RATE_TYPE = "SHARE_CLOSE"  # market_rates rows holding share closes

# --- reviews ----------------------------------------------------------------
REVIEW_ANNOUNCED = "announced"
REVIEW_APPROVED = "approved"

# --- equity -----------------------------------------------------------------
EXCLUDED_STATUS_MARKERS = ("DELETED", "NOT_AGREED")
DECLARED_YES = "Y"

# --- loans ------------------------------------------------------------------
LOAN_SIGNUP = "Sign up"
LOAN_SIGNUP_TWO_YEAR = "Sign up (2 года)"
LOAN_RETENTION = "Retention"
LOAN_TYPE_COLUMNS = {  # loan type -> column prefix in the statement
    LOAN_SIGNUP: "signup",
    LOAN_SIGNUP_TWO_YEAR: "signup2",
    LOAN_RETENTION: "retention",
}
LOAN_IRC_FLAG = 0
LOAN_PEOPLE_GROUPS = (10, 11, 12)
LOAN_NET_RATIO = "0.87"  # loans are grossed up for a 13% income tax
LOAN_TWO_YEAR_SHIFT_MONTHS = 12

# --- headcount --------------------------------------------------------------
REVERSAL_DATA_TYPE = "сторно"  # data_type of a reversal row
MAIN_CALENDAR = "Бухгалтерский"  # period_set_name of the accounting calendar
PERIOD_APPLICATIONS = (801, 101)
FIRST_REFRESH_PERIOD = dt.date(2012, 1, 1)
PERIOD_OPEN = "O"
PERIOD_CLOSED = "C"
NOT_ADJUSTMENT = "N"
REPLACEMENT_MARKER = "REPLACEMENT"
POSITION_REPLACEMENT = "replacement"
POSITION_NEW = "new"

# Cause codes of a headcount change, in rule order.
CAUSE_HIRE = "hire"
CAUSE_TERMINATION = "termination"
CAUSE_INTERN_TO_STAFF = "intern_to_staff"
CAUSE_STAFF_TO_INTERN = "staff_to_intern"
CAUSE_MATERNITY_START = "maternity_start"
CAUSE_MATERNITY_END = "maternity_end"
CAUSE_OUTSTAFF_TO_STAFF = "outstaff_to_staff"
CAUSE_STAFF_TO_OUTSTAFF = "staff_to_outstaff"
CAUSE_HEADCOUNT_CHANGE = "headcount_change"
CAUSE_TRANSFER_WITH_BUDGET = "transfer_with_budget"
CAUSE_TRANSFER_WITHOUT_BUDGET = "transfer_without_budget"
CAUSE_MANUAL_ADJUSTMENT = "manual_adjustment"

# Labels the source system shows for each cause code. The two transfer labels
# contain Latin look-alike letters (a Latin "c" and a final Latin "a").
CAUSE_SOURCE_LABELS = {
    CAUSE_HIRE: "найм",
    CAUSE_TERMINATION: "увольнение",
    CAUSE_INTERN_TO_STAFF: "найм стажера",
    CAUSE_STAFF_TO_INTERN: "увольнение в стажеры",
    CAUSE_MATERNITY_START: "уход в декрет",
    CAUSE_MATERNITY_END: "выход из декрета",
    CAUSE_OUTSTAFF_TO_STAFF: "найм из Outstaff",
    CAUSE_STAFF_TO_OUTSTAFF: "увольнение в Outstaff",
    CAUSE_HEADCOUNT_CHANGE: "изменение численности",
    CAUSE_TRANSFER_WITH_BUDGET: "перевод c бюджетом",
    CAUSE_TRANSFER_WITHOUT_BUDGET: "перевод без бюджетa",
    CAUSE_MANUAL_ADJUSTMENT: "изменения по ручным загрузкам",
}
POSITION_KIND_SOURCE_LABELS = {POSITION_REPLACEMENT: "замена", POSITION_NEW: "новый"}

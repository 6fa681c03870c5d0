"""Small made-up inputs for hand-worked cases (invented people, sites and ids)."""

import datetime as dt

EMPLOYEE_SCHEMA = (
    "employee_id bigint, agent_id bigint, email string, full_name string, site string, lob string, role string, "
    "designation string, supervisor_email string, wave string, status string, induction date, training_start date, "
    "nesting_start date, cert_planned date, cert_actual date, training2_start date, nesting2_start date, cert2_planned date, "
    "cert2_actual date, multi_chat_from date, last_working_day date, exit_type string, exit_reason string, exported_at timestamp_ntz"
)


def employee(eid, aid, email, lob="Stay Chat", site="Northgate", status="Active", cert=dt.date(2025, 1, 1), lwd=None, exit_type=None):
    """One made-up HR record; milestones well before the span unless given."""
    return (eid, aid, email, "Test Person", site, lob, "Agent", "Associate", "lead@example.test", "W1", status,
            dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1), cert, cert, None, None, None, None, None,
            lwd, exit_type, None, dt.datetime(2026, 4, 13, 6, 0))

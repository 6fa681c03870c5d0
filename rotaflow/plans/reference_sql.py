"""DuckDB statements that state independently what some queries return.

They run over views named after the tables and serve as a second, plainly
relational implementation in the tests: the Spark job and the SQL must agree
row for row. Shared stages are written once as CTE text and composed into one
statement per query.
"""

from __future__ import annotations


def _ts(col: str) -> str:
    """First matching layout of the state log, per row."""
    t = f"trim({col})"
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_cast({t} AS TIMESTAMP) END, "
        f"CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]') "
        f"THEN try_strptime(upper({t}), '%m/%d/%Y %I:%M:%S %p') END, "
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') THEN try_cast({t} AS TIMESTAMP) END)"
    )


def _clock(col: str) -> str:
    """Seconds since midnight of an ``h:mm AM`` text."""
    t = f"upper(trim({col}))"
    p = "'^(\\d{1,2}):(\\d{2})\\s*([AP]M)$'"
    h = f"CAST(regexp_extract({t}, {p}, 1) AS INTEGER)"
    m = f"CAST(regexp_extract({t}, {p}, 2) AS INTEGER)"
    ap = f"regexp_extract({t}, {p}, 3)"
    return f"(CASE WHEN regexp_matches({t}, {p}) THEN ((({h}) % 12) + CASE WHEN {ap} = 'PM' THEN 12 ELSE 0 END) * 3600 + ({m}) * 60 END)"


CLEAN_STATES = f"""
typed_states AS (
  SELECT lower(trim(email)) AS email, trim(queue) AS queue, trim(state) AS state, active_contacts, productive,
         {_ts('start_text')} AS start, {_ts('end_text')} AS "end", site
  FROM agent_states
),
clean_states AS (
  SELECT DISTINCT email, queue, state, active_contacts, productive, start, "end",
         CAST(floor((epoch_us("end") - epoch_us(start)) / 1000000) AS BIGINT) AS seconds, site
  FROM typed_states
  WHERE start IS NOT NULL AND "end" IS NOT NULL AND "end" >= start
    AND epoch_us("end") - epoch_us(start) < CAST(36000000000 AS BIGINT)
)"""

EMPLOYEE_DIRECTORIES = """
emp AS (SELECT DISTINCT * FROM employees),
by_email AS (
  SELECT * FROM (
    SELECT lower(trim(email)) AS email_key, employee_id, agent_id, site, lob, status,
           row_number() OVER (PARTITION BY lower(trim(email))
             ORDER BY (status = 'Active') DESC NULLS LAST, exported_at DESC NULLS LAST, employee_id DESC NULLS LAST, lob DESC NULLS LAST) AS rn
    FROM emp WHERE email IS NOT NULL) WHERE rn = 1
),
by_agent AS (
  SELECT * FROM (
    SELECT agent_id, employee_id, lower(trim(email)) AS email_key, site, lob, status,
           row_number() OVER (PARTITION BY agent_id
             ORDER BY (status = 'Active') DESC NULLS LAST, exported_at DESC NULLS LAST, employee_id DESC NULLS LAST, lob DESC NULLS LAST) AS rn
    FROM emp WHERE agent_id IS NOT NULL) WHERE rn = 1
),
current_emp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
             ORDER BY (status = 'Active') DESC NULLS LAST, exported_at DESC NULLS LAST, last_working_day DESC NULLS LAST, lob DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM emp WHERE employee_id IS NOT NULL) WHERE rn = 1
)"""

SCHEDULE_ACTIVITIES = f"""
marked AS (
  SELECT file, row_no,
         CASE WHEN regexp_matches(trim(agent), '^Agent:\\s*\\d+') THEN CAST(regexp_extract(trim(agent), '^Agent:\\s*(\\d+)', 1) AS BIGINT) END AS band_agent,
         CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) AS band_date,
         trim(activity) AS activity,
         CASE WHEN starts_with(trim(agent), 'Generation Date:')
              THEN try_strptime(upper(trim(substr(trim(agent), 17))), '%m/%d/%Y %I:%M %p') END AS footer,
         coalesce(trim(agent) = 'Agent' OR trim(activity) = 'Activity', false) AS is_header,
         coalesce(starts_with(trim(agent), 'Generation Date:'), false) AS is_footer,
         {_clock('activity_start')} AS start_s, {_clock('activity_end')} AS end_s
  FROM schedule_report
),
filled AS (
  SELECT *,
         last_value(band_agent IGNORE NULLS) OVER w AS agent_id,
         last_value(band_date IGNORE NULLS) OVER w AS day,
         max(footer) OVER (PARTITION BY file) AS generation_time
  FROM marked
  WINDOW w AS (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
parsed AS (
  SELECT file, row_no, agent_id, day, activity, start_s, end_s, generation_time FROM filled
  WHERE activity IS NOT NULL AND NOT is_header AND NOT is_footer AND agent_id IS NOT NULL AND day IS NOT NULL
),
winning_file AS (
  SELECT agent_id, day, file FROM (
    SELECT agent_id, day, file, row_number() OVER (PARTITION BY agent_id, day
             ORDER BY generation_time IS NULL, generation_time DESC, file DESC) AS rn
    FROM (SELECT DISTINCT agent_id, day, file, generation_time FROM parsed)) WHERE rn = 1
),
newest AS (SELECT p.* FROM parsed p JOIN winning_file w USING (agent_id, day, file)),
firsts AS (SELECT agent_id, day, arg_min(start_s, row_no) AS first_s FROM newest WHERE start_s IS NOT NULL GROUP BY agent_id, day),
placed0 AS (
  SELECT n.*, CASE WHEN n.start_s IS NOT NULL AND n.end_s IS NOT NULL THEN
           CAST(n.day AS TIMESTAMP) + to_days(CASE WHEN n.start_s < f.first_s THEN 1 ELSE 0 END) + to_seconds(n.start_s) END AS start
  FROM newest n LEFT JOIN firsts f USING (agent_id, day)
),
activities AS (
  SELECT *, CAST(epoch("end") - epoch(start) AS BIGINT) AS seconds FROM (
    SELECT *, CASE WHEN start IS NOT NULL THEN
             CASE WHEN CAST(CAST(start AS DATE) AS TIMESTAMP) + to_seconds(end_s) <= start
                  THEN CAST(CAST(start AS DATE) AS TIMESTAMP) + to_seconds(end_s) + to_days(1)
                  ELSE CAST(CAST(start AS DATE) AS TIMESTAMP) + to_seconds(end_s) END END AS "end"
    FROM placed0)
)"""

SCHEDULE_DAYS = """
schedule_days AS (
  SELECT agent_id, day AS date, min(start) AS shift_start, max("end") AS shift_end,
         coalesce(sum(seconds) FILTER (WHERE activity = 'Open Time'), 0) / 3600.0 AS open_h,
         coalesce(sum(seconds) FILTER (WHERE activity = 'Extra Hours'), 0) / 3600.0 AS extra_h,
         coalesce(sum(seconds) FILTER (WHERE activity = 'Break'), 0) / 3600.0 AS break_h,
         coalesce(sum(seconds) FILTER (WHERE activity = 'Lunch'), 0) / 3600.0 AS lunch_h,
         coalesce(sum(seconds) FILTER (WHERE activity IN ('Training', 'Coaching')), 0) / 3600.0 AS training_h,
         coalesce(sum(seconds) FILTER (WHERE activity IN ('Annual Leave', 'Sick Leave')), 0) / 3600.0 AS leave_h,
         coalesce(sum(seconds) FILTER (WHERE activity = 'NCNS'), 0) / 3600.0 AS ncns_h,
         arg_min(activity, row_no) AS first_activity
  FROM activities GROUP BY agent_id, day
)"""

SCHEDULE_SLOTS = """
schedule_slots AS (
  SELECT agent_id, day AS date, slot_start, activity,
         (epoch_us(least(slot_start + INTERVAL 30 MINUTE, "end")) - epoch_us(greatest(slot_start, start))) / 60000000.0 AS minutes,
         activity IN ('Open Time', 'Extra Hours') AS productive
  FROM (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, start), time_bucket(INTERVAL 30 MINUTE, "end" - INTERVAL 1 MICROSECOND), INTERVAL 30 MINUTE)) AS slot_start
    FROM activities WHERE start IS NOT NULL AND activity <> 'Off' AND "end" > start)
  WHERE least(slot_start + INTERVAL 30 MINUTE, "end") > greatest(slot_start, start)
)"""

ACTIVITY_SLOTS = """
activity_pieces AS (
  SELECT email, slot_start, state, productive, active_contacts, site,
         CAST(floor((epoch_us(least(slot_start + INTERVAL 30 MINUTE, "end")) - epoch_us(start)) / 1000000)
            - floor((epoch_us(greatest(slot_start, start)) - epoch_us(start)) / 1000000) AS BIGINT) AS seconds
  FROM (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, start), time_bucket(INTERVAL 30 MINUTE, "end" - INTERVAL 1 MICROSECOND), INTERVAL 30 MINUTE)) AS slot_start
    FROM clean_states WHERE "end" > start)
  WHERE least(slot_start + INTERVAL 30 MINUTE, "end") > greatest(slot_start, start)
),
activity_slots AS (
  SELECT a.email, a.slot_start, a.state, a.productive, coalesce(e.lob, 'Unknown') AS lob, a.seconds
  FROM activity_pieces a LEFT JOIN by_email e ON a.email = e.email_key
)"""

STATE_LOG_INGEST = f"WITH {CLEAN_STATES}\nSELECT * FROM clean_states"

SCHEDULE_DAY_BUILD = (
    f"WITH {SCHEDULE_ACTIVITIES},\n{SCHEDULE_DAYS}\n"
    "SELECT agent_id, date, shift_start, shift_end, open_h, extra_h, break_h, lunch_h, training_h, leave_h, ncns_h,"
    " open_h + extra_h AS target_h FROM schedule_days"
)

SCHEDULE_SLOTS_SQL = f"WITH {SCHEDULE_ACTIVITIES},\n{SCHEDULE_SLOTS}\nSELECT * FROM schedule_slots"

ACTIVITY_SLOTS_SQL = f"WITH {CLEAN_STATES},\n{EMPLOYEE_DIRECTORIES},\n{ACTIVITY_SLOTS}\nSELECT * FROM activity_slots"

SLOT_ADHERENCE = f"""WITH {CLEAN_STATES},
{EMPLOYEE_DIRECTORIES},
{SCHEDULE_ACTIVITIES},
{SCHEDULE_SLOTS},
{ACTIVITY_SLOTS},
sched AS (
  SELECT agent_id, slot_start, coalesce(sum(minutes) FILTER (WHERE productive), 0) AS sched_min
  FROM schedule_slots GROUP BY agent_id, slot_start
),
actual AS (
  SELECT email, slot_start, sum(seconds) AS actual_s FROM activity_slots
  WHERE coalesce(productive, false) AND state NOT IN ('Offline', 'End of Shift')
  GROUP BY email, slot_start
)
SELECT s.agent_id, s.slot_start,
       least(s.sched_min / 60.0, 0.5) AS scheduled_productive_h,
       coalesce(a.actual_s, 0) / 3600.0 AS actual_productive_h,
       least(coalesce(a.actual_s, 0) / 3600.0, least(s.sched_min / 60.0, 0.5)) AS adherent_h
FROM sched s LEFT JOIN by_agent g ON s.agent_id = g.agent_id
LEFT JOIN actual a ON a.email = g.email_key AND a.slot_start = s.slot_start"""

SHIFT_TRACKING_CODES = f"""WITH {SCHEDULE_ACTIVITIES},
{SCHEDULE_DAYS},
coded AS (
  SELECT agent_id, date, shift_start, shift_end,
         CASE WHEN ncns_h > 0 AND (ncns_h <= 5 OR (ncns_h > 3 AND open_h > 0)) THEN 'HDL'
              WHEN ncns_h > 0 THEN 'NCNS'
              WHEN open_h > 0 AND extra_h > 0 THEN 'PR-OT'
              WHEN extra_h > 0 AND open_h = 0 THEN 'PO'
              WHEN open_h > 0 THEN 'PR'
              ELSE first_activity END AS code
  FROM schedule_days
)
SELECT agent_id, date, code,
       coalesce(code IN ('PR', 'PR-OT') AND hour(shift_start) >= 15 AND CAST(shift_end AS DATE) > CAST(shift_start AS DATE), false) AS night
FROM coded"""

INFER_NIGHT_SHIFT = f"""WITH {CLEAN_STATES},
daily AS (SELECT email, CAST(start AS DATE) AS date, min(start) AS first_start FROM clean_states GROUP BY 1, 2)
SELECT email, date, first_start, hour(first_start) < 4 AS night,
       lag(hour(first_start) < 4) OVER (PARTITION BY email ORDER BY date) AS previous_night
FROM daily"""

PRODUCTIVITY_MIX = f"""WITH {CLEAN_STATES},
{EMPLOYEE_DIRECTORIES},
s AS (
  SELECT c.*, coalesce(e.lob, 'Unknown') AS lob,
         state IN ('Handling', 'After Contact Work') AS is_h, state = 'Available' AS is_a, state IN ('Break', 'Lunch') AS is_b,
         coalesce(productive, false) AND state NOT IN ('Offline', 'End of Shift') AS is_p
  FROM clean_states c LEFT JOIN by_email e ON c.email = e.email_key
)
SELECT CAST(start AS DATE) AS date, site, lob,
       coalesce(sum(seconds) FILTER (WHERE is_h), 0) / 3600.0 AS handling_h,
       coalesce(sum(seconds) FILTER (WHERE is_a), 0) / 3600.0 AS available_h,
       coalesce(sum(seconds) FILTER (WHERE is_b), 0) / 3600.0 AS break_h,
       coalesce(sum(seconds) FILTER (WHERE NOT is_h AND NOT is_a AND NOT is_b AND is_p), 0) / 3600.0 AS other_productive_h,
       coalesce(sum(seconds) FILTER (WHERE NOT is_h AND NOT is_a AND NOT is_b AND NOT is_p), 0) / 3600.0 AS non_productive_h,
       count(DISTINCT email) AS heads
FROM s GROUP BY 1, 2, 3"""

HEADCOUNT_BASE = f"""{EMPLOYEE_DIRECTORIES},
spine AS (
  SELECT c.*, CAST(d AS DATE) AS day
  FROM current_emp c, unnest(generate_series(CAST(greatest(c.induction, DATE '2026-03-02') AS TIMESTAMP), TIMESTAMP '2026-04-12', INTERVAL 1 DAY)) t(d)
  WHERE greatest(c.induction, DATE '2026-03-02') <= DATE '2026-04-12'
),
chg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, effective_date
              ORDER BY entered_at DESC NULLS LAST, lob DESC NULLS LAST, role DESC NULLS LAST, designation DESC NULLS LAST, supervisor_email DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM staffing_changes)) WHERE rn = 1
),
as_of AS (
  SELECT s.*, c.effective_date AS change_date, c.lob AS c_lob, c.role AS c_role, c.designation AS c_designation, c.supervisor_email AS c_sup
  FROM spine s ASOF LEFT JOIN chg c ON s.employee_id = c.employee_id AND s.day >= c.effective_date
),
hc AS (
  SELECT employee_id, day, site, coalesce(c_lob, lob) AS lob, coalesce(c_role, role) AS role,
         coalesce(c_designation, designation) AS designation, coalesce(c_sup, supervisor_email) AS supervisor_email,
         CASE WHEN last_working_day IS NULL OR day <= last_working_day THEN 'Active' ELSE exit_type END AS status,
         change_date, last_working_day, email
  FROM as_of
)"""

HEADCOUNT_DAY_BUILD = f"WITH {HEADCOUNT_BASE}\nSELECT employee_id, day, site, lob, role, designation, supervisor_email, status FROM hc"

STAFFING_AS_OF = f"WITH {HEADCOUNT_BASE}\nSELECT employee_id, day, change_date, lob, role, supervisor_email FROM hc"

PRUNE_EXITS = (
    f"WITH {HEADCOUNT_BASE}\nSELECT employee_id, day, site, lob, role, designation, supervisor_email, status FROM hc "
    "WHERE last_working_day IS NULL OR (year(day) * 12 + month(day)) - (year(last_working_day) * 12 + month(last_working_day)) <= 3"
)

GLOBAL_WEEKLY_HEADCOUNT = f"""WITH {HEADCOUNT_BASE}
SELECT email, week_start, site, lob, status FROM (
  SELECT lower(trim(email)) AS email, day AS week_start, site, lob, status,
         row_number() OVER (PARTITION BY lower(trim(email)), day ORDER BY (status = 'Active') DESC NULLS LAST, employee_id DESC) AS rn
  FROM hc WHERE isodow(day) = 1 AND day BETWEEN DATE '2026-03-02' AND DATE '2026-04-06' AND email IS NOT NULL)
WHERE rn = 1"""


def _stage(prefix: str, induction: bool) -> str:
    sfx = "2" if prefix else ""
    expr = (
        f"CASE WHEN cert{sfx}_actual <= day THEN 'Production' "
        f"WHEN cert{sfx}_planned <= day THEN 'Extended Nesting' "
        f"WHEN nesting{sfx}_start <= day THEN 'Nesting' "
        f"WHEN training{sfx}_start <= day THEN 'Training' "
    )
    if induction:
        expr += "WHEN induction <= day THEN 'Induction' "
    return expr + "END"


LIFECYCLE_STAGE = f"CASE WHEN ({_stage('2', False)}) IS NOT NULL THEN 'Re-' || ({_stage('2', False)}) ELSE ({_stage('', True)}) END"

LIFECYCLE_STATUS = f"""WITH {HEADCOUNT_BASE}
SELECT employee_id, day, stage FROM (SELECT employee_id, day, {LIFECYCLE_STAGE} AS stage FROM spine) WHERE stage IS NOT NULL"""

TENURE_BANDS = f"""WITH {HEADCOUNT_BASE},
st AS (SELECT employee_id, day, cert_actual, {LIFECYCLE_STAGE} AS stage FROM spine),
d AS (SELECT employee_id, day, CASE WHEN stage = 'Production' THEN CAST(day - cert_actual AS INTEGER) END AS days_in_production FROM st WHERE stage IS NOT NULL)
SELECT employee_id, day, days_in_production,
       CASE WHEN days_in_production IS NULL THEN 'Nesting' WHEN days_in_production <= 30 THEN '0-30'
            WHEN days_in_production <= 60 THEN '31-60' WHEN days_in_production <= 90 THEN '61-90' ELSE '90+' END AS band
FROM d"""

EMPLOYEE_DEDUPE_AUDIT = f"""WITH {EMPLOYEE_DIRECTORIES},
conf AS (
  SELECT employee_id, count(*) AS records, string_agg(DISTINCT status, ',' ORDER BY status) AS statuses
  FROM emp WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
)
SELECT c.employee_id, c.records, c.statuses, k.lob AS kept_lob, k.status AS kept_status
FROM conf c LEFT JOIN current_emp k USING (employee_id)"""

ROSTER_DAYS = """
pubs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, week_start
              ORDER BY published_at DESC, mon DESC, tue DESC, wed DESC, thu DESC, fri DESC, sat DESC, sun DESC, agent_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM roster_weeks)) WHERE rn = 1
),
cells AS (
  SELECT employee_id, agent_id, week_start, week_start + i AS day,
         CASE WHEN nullif(upper(trim(cell)), '') IN ('OFF', 'WO', '-') THEN 'OFF' ELSE nullif(upper(trim(cell)), '') END AS code
  FROM (
    SELECT employee_id, agent_id, week_start, unnest([0, 1, 2, 3, 4, 5, 6]) AS i, unnest([mon, tue, wed, thu, fri, sat, sun]) AS cell
    FROM pubs)
),
roster_days AS (
  SELECT *, CASE WHEN is_shift THEN CAST(day AS TIMESTAMP) + to_seconds(s) END AS shift_start,
         CASE WHEN is_shift THEN CAST(day AS TIMESTAMP) + to_seconds(CASE WHEN e <= s THEN e + 86400 ELSE e END) END AS shift_end,
         CASE WHEN is_shift THEN CASE WHEN (CASE WHEN e <= s THEN e + 86400 ELSE e END) - s = 9 * 3600 THEN 8.0
                                      ELSE ((CASE WHEN e <= s THEN e + 86400 ELSE e END) - s) / 3600.0 END ELSE 0.0 END AS paid_h
  FROM (
    SELECT *, coalesce(regexp_full_match(code, '\\d{4}-\\d{4}'), false) AS is_shift,
           try_cast(substr(code, 1, 2) AS INTEGER) * 3600 + try_cast(substr(code, 3, 2) AS INTEGER) * 60 AS s,
           try_cast(substr(code, 6, 2) AS INTEGER) * 3600 + try_cast(substr(code, 8, 2) AS INTEGER) * 60 AS e
    FROM cells)
)"""

ROSTER_DAY_BUILD = f"WITH {ROSTER_DAYS}\nSELECT employee_id, agent_id, day, code, shift_start, shift_end, paid_h FROM roster_days"

APPROVED_LEAVE = """
leave AS (
  SELECT agent_id, day, request_code FROM (
    SELECT agent_id, request_date AS day, request_code,
           row_number() OVER (PARTITION BY agent_id, request_date ORDER BY submitted_at DESC, request_code DESC) AS rn
    FROM (
      SELECT *, CASE upper(regexp_replace(request_type, '\\s+', '', 'g'))
                  WHEN 'AL' THEN 'AL' WHEN 'ANNUALLEAVE' THEN 'AL' WHEN 'VACATION' THEN 'AL'
                  WHEN 'SL' THEN 'SL' WHEN 'SICK' THEN 'SL' WHEN 'SICKLEAVE' THEN 'SL'
                  WHEN 'CO' THEN 'CO' WHEN 'HAL' THEN 'HAL' WHEN 'HSL' THEN 'HSL' END AS request_code
      FROM roster_requests WHERE status = 'Approved' AND agent_id IS NOT NULL)
    WHERE request_code IS NOT NULL) WHERE rn = 1
)"""

AUDIT_LEAVE = f"""WITH {ROSTER_DAYS},
{APPROVED_LEAVE},
j AS (
  SELECT coalesce(r.agent_id, l.agent_id) AS agent_id, coalesce(r.day, l.day) AS day, r.code AS roster_code, l.request_code
  FROM (SELECT agent_id, day, code FROM roster_days WHERE agent_id IS NOT NULL) r
  FULL JOIN leave l ON r.agent_id = l.agent_id AND r.day = l.day
),
k AS (SELECT *, coalesce(roster_code IN ('AL', 'SL', 'CO', 'HAL'), false) AS r_leave, request_code IS NOT NULL AS q_leave FROM j)
SELECT agent_id, day, roster_code, request_code,
       CASE WHEN r_leave AND NOT q_leave THEN 'not requested' WHEN q_leave AND NOT r_leave THEN 'not rostered' ELSE 'code differs' END AS issue
FROM k WHERE (r_leave AND NOT q_leave) OR (q_leave AND NOT r_leave) OR (r_leave AND q_leave AND roster_code <> request_code)"""

OVERLAY_LEAVE = f"""WITH {ROSTER_DAYS},
{APPROVED_LEAVE},
j AS (
  SELECT r.agent_id, r.day, r.week_start,
         CASE WHEN l.request_code IS NOT NULL AND coalesce(r.code <> 'OFF', true) THEN l.request_code ELSE r.code END AS final_code,
         l.request_code IS NOT NULL AND coalesce(r.code = 'OFF', false) AS conflict
  FROM roster_days r LEFT JOIN leave l ON r.agent_id = l.agent_id AND r.day = l.day
  WHERE r.agent_id IS NOT NULL
)
SELECT agent_id, day, final_code, conflict,
       count(*) FILTER (WHERE final_code = 'AL') OVER (PARTITION BY agent_id, week_start) AS al_days,
       count(*) FILTER (WHERE final_code = 'CO') OVER (PARTITION BY agent_id, week_start) AS co_days
FROM j"""

RESTORE_BASE_SHIFT = f"""WITH {ROSTER_DAYS},
base AS (
  SELECT employee_id, week_start, code AS base_shift FROM (
    SELECT employee_id, week_start, code, row_number() OVER (PARTITION BY employee_id, week_start ORDER BY count(*) DESC, code) AS rn
    FROM roster_days WHERE is_shift GROUP BY employee_id, week_start, code) WHERE rn = 1
)
SELECT r.employee_id, r.day, r.code AS old_code, coalesce(b.base_shift, '0000-0000') AS new_code
FROM roster_days r LEFT JOIN base b USING (employee_id, week_start)
WHERE r.code IN ('AL', 'SL', 'CO', 'HAL')"""

CONTACT_ROWS = """
crow AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY conversation_id, email, joined
              ORDER BY queue DESC NULLS LAST, site DESC NULLS LAST, product DESC NULLS LAST, outbound DESC NULLS LAST,
                       handles DESC NULLS LAST, handle_s DESC NULLS LAST, talk_s DESC NULLS LAST, hold_s DESC NULLS LAST,
                       wrap_s DESC NULLS LAST, followup_min DESC NULLS LAST, offered DESC NULLS LAST, surveys DESC NULLS LAST,
                       promoter_rate DESC NULLS LAST, detractor_rate DESC NULLS LAST, idle_s DESC NULLS LAST,
                       response_s DESC NULLS LAST, disconnect DESC NULLS LAST, ghost DESC NULLS LAST, requeued DESC NULLS LAST,
                       transfer_queue DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM contacts)) WHERE rn = 1
)"""

CONTACT_FLAGS = f"""WITH {CONTACT_ROWS}
SELECT conversation_id, email, joined,
       coalesce(followup_min <= 4320, false) AS followup, coalesce(handle_s < 240, false) AS short,
       coalesce(handle_s >= 1500, false) AS long, coalesce(hold_s > 300, false) AS long_hold,
       transfer_queue IS NOT NULL AS transferred, coalesce(contains(transfer_queue, 'TIER3'), false) AS tier3
FROM crow"""

NPS_COUNTS = f"""WITH {CONTACT_ROWS},
n AS (
  SELECT conversation_id, email, joined, surveys,
         CAST(round_even(coalesce(promoter_rate, 0) * surveys, 0) AS BIGINT) AS promoters,
         CAST(round_even(coalesce(detractor_rate, 0) * surveys, 0) AS BIGINT) AS detractors
  FROM crow WHERE surveys > 0
)
SELECT conversation_id, email, joined, promoters, detractors, CAST(surveys - promoters - detractors AS BIGINT) AS neutrals,
       CASE WHEN promoters >= detractors AND promoters >= surveys - promoters - detractors THEN 'Promoter'
            WHEN detractors >= surveys - promoters - detractors THEN 'Detractor' ELSE 'Neutral' END AS nps_type
FROM n"""

APPORTION_OFFERS = f"""WITH {CONTACT_ROWS}
SELECT conversation_id, email, joined, offered / count(*) OVER (PARTITION BY conversation_id, offered) AS offered_share FROM crow"""

DELAYED_CLOSURE = """WITH c AS (SELECT DISTINCT * FROM contacts),
d AS (SELECT *, coalesce(idle_s > 240, false) AS delayed, (idle_s - 240) / 60.0 AS m FROM c)
SELECT email, CAST(joined AS DATE) AS date, count(*) AS contacts, count(*) FILTER (WHERE delayed) AS delayed,
       count(*) FILTER (WHERE delayed AND m > 0 AND m <= 1) AS b1, count(*) FILTER (WHERE delayed AND m > 1 AND m <= 2) AS b2,
       count(*) FILTER (WHERE delayed AND m > 2 AND m <= 3) AS b3, count(*) FILTER (WHERE delayed AND m > 3 AND m <= 4) AS b4,
       count(*) FILTER (WHERE delayed AND m > 4 AND m <= 5) AS b5, count(*) FILTER (WHERE delayed AND m > 5 AND m <= 10) AS b10,
       count(*) FILTER (WHERE delayed AND m > 10 AND m <= 15) AS b15, count(*) FILTER (WHERE delayed AND m > 15 AND m <= 30) AS b30,
       count(*) FILTER (WHERE delayed AND m > 30) AS b30plus,
       count(*) FILTER (WHERE disconnect) AS disconnects, count(*) FILTER (WHERE ghost) AS ghosts, count(*) FILTER (WHERE requeued) AS requeues
FROM d GROUP BY 1, 2"""

DUET_SCORES = """WITH a AS (
  SELECT conversation_id, lower(trim(question)) AS q,
         CASE WHEN try_cast(trim(answer) AS INTEGER) BETWEEN 1 AND 7 THEN try_cast(trim(answer) AS INTEGER) END AS v
  FROM survey_responses WHERE answer IS NOT NULL
),
p AS (
  SELECT conversation_id, max(v) FILTER (WHERE q = 'happy') AS h, max(v) FILTER (WHERE q = 'surprised') AS s,
         max(v) FILTER (WHERE q = 'usability') AS u, max(v) FILTER (WHERE q = 'ease') AS e, max(v) FILTER (WHERE q = 'trust') AS t
  FROM a GROUP BY conversation_id
)
SELECT conversation_id,
       CASE WHEN h IS NULL OR s IS NULL THEN NULL WHEN h >= 4 AND s >= 3 THEN 100 ELSE 0 END AS delight,
       CAST(round((u - 1) / 6.0 * 100) AS INTEGER) AS usability, CAST(round((e - 1) / 6.0 * 100) AS INTEGER) AS ease,
       CAST(round((t - 1) / 6.0 * 100) AS INTEGER) AS trust,
       CASE WHEN h IS NULL OR s IS NULL OR u IS NULL OR e IS NULL OR t IS NULL THEN NULL
            WHEN h >= 4 AND s >= 3 AND u + e >= 13 AND e >= 6 AND t >= 6 THEN 100 ELSE 0 END AS duet
FROM p"""

KPI_SUMMARY = f"""WITH {EMPLOYEE_DIRECTORIES},
c AS (
  SELECT d.*, coalesce(e.lob, 'Unknown') AS lob, date_trunc('week', CAST(d.joined AS DATE)) AS week_start
  FROM (SELECT DISTINCT * FROM contacts) d LEFT JOIN by_email e ON lower(trim(d.email)) = e.email_key
),
{CONTACT_ROWS.strip()},
kn AS (
  SELECT coalesce(e.lob, 'Unknown') AS lob, CAST(date_trunc('week', CAST(k.joined AS DATE)) AS DATE) AS week_start,
         sum(round_even(coalesce(promoter_rate, 0) * surveys, 0)) AS p, sum(round_even(coalesce(detractor_rate, 0) * surveys, 0)) AS dd,
         sum(surveys) AS s
  FROM crow k LEFT JOIN by_email e ON lower(trim(k.email)) = e.email_key WHERE k.surveys > 0 GROUP BY 1, 2
),
ans AS (
  SELECT conversation_id, coalesce(bool_or(lower(regexp_replace(answer, '\\s+', '', 'g')) = 'yes') FILTER (WHERE lower(trim(question)) = 'resolved'), false) AS resolved,
         true AS surveyed
  FROM survey_responses WHERE answer IS NOT NULL GROUP BY conversation_id
),
duet AS ({DUET_SCORES.replace('WITH a AS', 'WITH a2 AS').replace('FROM a GROUP', 'FROM a2 GROUP')}),
base AS (
  SELECT lob, CAST(week_start AS DATE) AS week_start, count(DISTINCT conversation_id) AS volume,
         avg(CASE WHEN coalesce(handle_s >= 1500, false) THEN 1.0 ELSE 0.0 END) AS long_rate,
         avg(CASE WHEN coalesce(handle_s < 240, false) THEN 1.0 ELSE 0.0 END) AS short_rate,
         avg(CASE WHEN coalesce(hold_s > 300, false) THEN 1.0 ELSE 0.0 END) AS hold_rate,
         avg(CASE WHEN transfer_queue IS NOT NULL THEN 1.0 ELSE 0.0 END) AS transfer_rate
  FROM c GROUP BY 1, 2
),
conv AS (
  SELECT lob, CAST(week_start AS DATE) AS week_start, conversation_id, max(handle_s) AS mh FROM c GROUP BY 1, 2, 3
),
convk AS (
  SELECT v.lob, v.week_start, avg(v.mh) AS aht,
         count(*) FILTER (WHERE a.resolved) AS ry, count(a.surveyed) AS rn, avg(d.duet) AS duet
  FROM conv v LEFT JOIN ans a USING (conversation_id) LEFT JOIN duet d USING (conversation_id)
  GROUP BY 1, 2
)
SELECT b.lob, b.week_start, b.volume, k.aht,
       CASE WHEN n.s > 0 THEN (n.p - n.dd) / n.s END AS nps,
       CASE WHEN k.rn > 0 THEN k.ry / k.rn END AS resolved_rate,
       b.long_rate, b.short_rate, b.hold_rate, b.transfer_rate, k.duet
FROM base b LEFT JOIN convk k USING (lob, week_start) LEFT JOIN kn n USING (lob, week_start)"""

SLOT_REQUIREMENTS = """WITH p AS (
  SELECT lob, site, measure, hours, published_at,
         CAST(plan_date AS TIMESTAMP) + to_seconds(CASE WHEN contains(trim(slot_time), ':')
             THEN CAST(split_part(trim(slot_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(slot_time), ':', 2) AS INTEGER) * 60
             ELSE CAST(round(CAST(trim(slot_time) AS DOUBLE) * 1440) AS INTEGER) * 60 END) AS slot_start
  FROM interval_plan
),
plan_newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lob, site, slot_start, measure ORDER BY published_at DESC, hours DESC NULLS LAST) AS rn FROM p)
  WHERE rn = 1
),
wide AS (
  SELECT lob, site, slot_start, max(hours) FILTER (WHERE measure = 'required') AS required_h,
         max(hours) FILTER (WHERE measure = 'forecast' AND site = 'ALL') AS forecast_h
  FROM plan_newest GROUP BY 1, 2, 3
)
SELECT *, sum(CASE WHEN site <> 'ALL' THEN coalesce(required_h, 0) ELSE 0 END) OVER (PARTITION BY lob, slot_start) AS all_site_required_h
FROM wide"""

PAYROLL_OVERTIME = """WITH s AS (SELECT DISTINCT * FROM payroll_sheet),
cells AS (
  SELECT employee_id, unit, CAST(month AS DATE) + CAST(n - 1 AS INTEGER) AS day, cell
  FROM (SELECT employee_id, unit, month, unnest(range(1, 32)) AS n,
               unnest([d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20,
                       d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31]) AS cell FROM s)
  WHERE cell IS NOT NULL AND date_trunc('month', CAST(month AS DATE) + CAST(n - 1 AS INTEGER)) = date_trunc('month', CAST(month AS DATE))
),
notes AS (
  SELECT employee_id, day, unit,
         try_cast(regexp_extract(cell, '\\(\\s*([0-9]+(?:\\.[0-9]+)?)\\s*hrs?\\s*-\\s*([^)]*?)\\s*\\)', 1) AS DOUBLE) AS h,
         trim(regexp_extract(cell, '\\(\\s*([0-9]+(?:\\.[0-9]+)?)\\s*hrs?\\s*-\\s*([^)]*?)\\s*\\)', 2)) AS st
  FROM cells
)
SELECT employee_id, day, sum(h) AS paid_h, arg_max(st, (unit, st)) AS pay_status
FROM notes WHERE h IS NOT NULL GROUP BY 1, 2 HAVING sum(h) > 0"""

QUARTERLY_AHT_TARGETS = f"""WITH {EMPLOYEE_DIRECTORIES},
q AS (
  SELECT coalesce(e.lob, 'Unknown') AS lob, CAST(date_trunc('quarter', CAST(joined AS DATE)) AS DATE) AS quarter_start,
         sum(handle_s) / sum(handles) AS aht
  FROM (SELECT DISTINCT * FROM contacts) c LEFT JOIN by_email e ON lower(trim(c.email)) = e.email_key GROUP BY 1, 2
)
SELECT lob, quarter_start, aht, lag(aht) OVER (PARTITION BY lob ORDER BY quarter_start) * 0.95 AS target FROM q"""

SCHEDULE_FILE_GAPS = """WITH w AS (
  SELECT DISTINCT try_cast(regexp_extract(file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS week FROM schedule_report
),
b AS (SELECT min(week) AS lo, max(week) AS hi FROM w WHERE week IS NOT NULL)
SELECT CAST(g AS DATE) AS missing_week FROM b, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT week FROM w WHERE week IS NOT NULL)"""

ALL_SQL: dict[str, str] = {
    "state_log_ingest": STATE_LOG_INGEST,
    "schedule_day_build": SCHEDULE_DAY_BUILD,
    "schedule_slots": SCHEDULE_SLOTS_SQL,
    "activity_slots": ACTIVITY_SLOTS_SQL,
    "slot_adherence": SLOT_ADHERENCE,
    "shift_tracking_codes": SHIFT_TRACKING_CODES,
    "infer_night_shift": INFER_NIGHT_SHIFT,
    "productivity_mix": PRODUCTIVITY_MIX,
    "roster_day_build": ROSTER_DAY_BUILD,
    "audit_leave": AUDIT_LEAVE,
    "overlay_leave": OVERLAY_LEAVE,
    "restore_base_shift": RESTORE_BASE_SHIFT,
    "contact_flags": CONTACT_FLAGS,
    "nps_counts": NPS_COUNTS,
    "apportion_offers": APPORTION_OFFERS,
    "delayed_closure": DELAYED_CLOSURE,
    "duet_scores": DUET_SCORES,
    "kpi_summary": KPI_SUMMARY,
    "slot_requirements": SLOT_REQUIREMENTS,
    "payroll_overtime": PAYROLL_OVERTIME,
    "quarterly_aht_targets": QUARTERLY_AHT_TARGETS,
    "schedule_file_gaps": SCHEDULE_FILE_GAPS,
}


SCHED_BY_EMAIL = """
sched_email AS (SELECT d.*, a.email_key AS email FROM schedule_days d JOIN by_agent a ON d.agent_id = a.agent_id)"""

DATED_STATES = """
daily_first AS (
  SELECT email, CAST(start AS DATE) AS date, hour(min(start)) < 4 AS night,
         lag(hour(min(start)) < 4) OVER (PARTITION BY email ORDER BY CAST(start AS DATE)) AS previous_night
  FROM clean_states GROUP BY 1, 2
),
prev_sched AS (
  SELECT email, date + 1 AS cal_date,
         bool_or(coalesce((hour(shift_start) >= 15 AND CAST(shift_end AS DATE) > CAST(shift_start AS DATE))
                 OR (CAST(shift_end AS DATE) = date + 1 AND shift_end <= CAST(date + 1 AS TIMESTAMP) + INTERVAL 10 HOUR), false)) AS night
  FROM sched_email GROUP BY 1, 2
),
dated AS (
  SELECT c.*, CASE WHEN (CASE WHEN p.email IS NOT NULL THEN p.night ELSE coalesce(f.previous_night, false) END)
                        AND hour(c.start) < 15 THEN CAST(c.start AS DATE) - 1 ELSE CAST(c.start AS DATE) END AS business_date
  FROM clean_states c
  LEFT JOIN prev_sched p ON p.email = c.email AND p.cal_date = CAST(c.start AS DATE)
  LEFT JOIN daily_first f ON f.email = c.email AND f.date = CAST(c.start AS DATE)
)"""

ACTIVITY_DAYS = """
act_agg AS (
  SELECT email, business_date, min(start) AS first_start, max("end") AS last_end,
         coalesce(sum(seconds) FILTER (WHERE state IN ('Handling', 'After Contact Work')), 0) AS handling_s,
         coalesce(sum(seconds) FILTER (WHERE state = 'Available'), 0) AS available_s,
         coalesce(sum(seconds) FILTER (WHERE state IN ('Away', 'Not Responding')), 0) AS away_s,
         coalesce(sum(seconds) FILTER (WHERE state = 'Break'), 0) AS break_s,
         coalesce(sum(seconds) FILTER (WHERE state = 'Lunch'), 0) AS lunch_s,
         coalesce(sum(seconds) FILTER (WHERE state IN ('Training', 'Coaching', 'Meeting')), 0) AS training_s,
         coalesce(sum(seconds) FILTER (WHERE coalesce(productive, false) AND state NOT IN ('Offline', 'End of Shift')), 0) AS productive_s,
         count(*) FILTER (WHERE state = 'Break' AND seconds > 60) AS breaks
  FROM dated GROUP BY 1, 2
),
activity_days AS (
  SELECT coalesce(a.email, s.email) AS email, coalesce(a.business_date, s.date) AS business_date, a.first_start, a.last_end,
         coalesce(handling_s, 0) AS handling_s, coalesce(available_s, 0) AS available_s, coalesce(away_s, 0) AS away_s,
         coalesce(break_s, 0) AS break_s, coalesce(lunch_s, 0) AS lunch_s, coalesce(training_s, 0) AS training_s,
         coalesce(productive_s, 0) AS productive_s, coalesce(breaks, 0) AS breaks
  FROM act_agg a FULL JOIN (SELECT DISTINCT email, date FROM sched_email) s ON a.email = s.email AND a.business_date = s.date
)"""

_DAILY_PRELUDE = f"WITH {CLEAN_STATES},\n{EMPLOYEE_DIRECTORIES},\n{SCHEDULE_ACTIVITIES},\n{SCHEDULE_DAYS},\n{SCHED_BY_EMAIL},\n{DATED_STATES}"

BUSINESS_DATE_ASSIGNMENT = f"{_DAILY_PRELUDE}\nSELECT email, state, start, \"end\", business_date FROM dated"

ACTIVITY_DAY_BUILD = f"""{_DAILY_PRELUDE},
{ACTIVITY_DAYS}
SELECT email, business_date, first_start, last_end, handling_s / 3600.0 AS handling_h, available_s / 3600.0 AS available_h,
       away_s / 3600.0 AS away_h, break_s / 3600.0 AS break_h, lunch_s / 3600.0 AS lunch_h, training_s / 3600.0 AS training_h,
       productive_s / 3600.0 AS productive_h, breaks
FROM activity_days"""

EXCEPTIONS = f"""{_DAILY_PRELUDE},
{ACTIVITY_DAYS},
stage_spine AS (
  SELECT employee_id, CAST(d AS DATE) AS day, c.*
  FROM current_emp c, unnest(generate_series(CAST(greatest(c.induction, DATE '2026-03-02') AS TIMESTAMP), TIMESTAMP '2026-04-12', INTERVAL 1 DAY)) t(d)
),
stages AS (SELECT employee_id, day, {LIFECYCLE_STAGE} AS stage FROM stage_spine),
ex0 AS (
  SELECT s.email, s.date AS business_date, s.target_h, s.training_h AS sched_training_h, s.shift_start, s.shift_end,
         a.first_start, a.last_end, coalesce(a.break_s, 0) AS break_s, coalesce(a.lunch_s, 0) AS lunch_s,
         coalesce(a.breaks, 0) AS breaks, coalesce(a.productive_s, 0) / 3600.0 AS productive_h,
         coalesce(a.training_s, 0) / 3600.0 AS training_h, coalesce(contains(st.stage, 'Nesting'), false) AS nesting
  FROM (SELECT *, open_h + extra_h AS target_h FROM sched_email) s
  LEFT JOIN activity_days a ON a.email = s.email AND a.business_date = s.date
  LEFT JOIN by_email e ON e.email_key = s.email
  LEFT JOIN stages st ON st.employee_id = e.employee_id AND st.day = s.date
  WHERE s.target_h > 0
),
ex AS (
  SELECT *,
         CAST(greatest(break_s - CASE WHEN nesting THEN 900 ELSE 1800 END, 0) AS BIGINT) AS excess_break_s,
         CAST(greatest(breaks - CASE WHEN nesting THEN 1 ELSE 2 END, 0) AS BIGINT) AS extra_breaks,
         CAST(greatest(lunch_s - 3600, 0) AS BIGINT) AS excess_lunch_s,
         CAST(CASE WHEN trunc((epoch_us(first_start) - epoch_us(shift_start)) / 1000000) > 180
                   THEN trunc((epoch_us(first_start) - epoch_us(shift_start)) / 1000000) ELSE 0 END AS BIGINT) AS late_s,
         CAST(coalesce(greatest(trunc((epoch_us(shift_end) - epoch_us(last_end)) / 1000000), 0), 0) AS BIGINT) AS early_s,
         CASE WHEN productive_h >= CASE WHEN nesting THEN 3 ELSE 7 END THEN 1.0
              WHEN productive_h >= CASE WHEN nesting THEN 2 ELSE 3 END THEN 0.5 ELSE 0.0 END AS worked_head
  FROM ex0
)"""

DAILY_EXCEPTIONS = f"""{EXCEPTIONS}
SELECT email, business_date, excess_break_s, extra_breaks, excess_lunch_s, late_s, early_s, worked_head,
       greatest(target_h - (late_s + excess_break_s + excess_lunch_s) / 3600.0, 0) AS adherent_h
FROM ex"""

DAILY_CONFORMANCE = f"""{EXCEPTIONS}
SELECT email, business_date, late_s AS late_over_s,
       CASE WHEN target_h <> 0 THEN (productive_h + training_h) / target_h END AS conformance,
       greatest(target_h - productive_h - training_h, 0) AS missed_h
FROM ex"""

SHIFT_DISCREPANCIES = f"""{EXCEPTIONS},
d AS (SELECT *, CASE WHEN target_h >= 6 THEN 1.0 WHEN target_h > 0 THEN 0.5 ELSE 0.0 END AS expected_head FROM ex
      WHERE NOT (sched_training_h >= target_h))
SELECT email, business_date, expected_head, worked_head,
       CASE WHEN worked_head <> expected_head THEN 'head' ELSE 'low productive' END AS reason
FROM d WHERE worked_head <> expected_head OR (target_h > 3.75 AND productive_h <= 3)"""

TARDINESS = f"""{_DAILY_PRELUDE},
{ACTIVITY_DAYS},
work AS (SELECT agent_id, day AS date, min(start) AS first_work FROM activities
         WHERE activity IN ('Open Time', 'Extra Hours') AND start IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT d.agent_id, d.date, w.first_work, a.first_start AS first_login,
         CAST(round((epoch_us(a.first_start) - epoch_us(w.first_work)) / 60000000.0) AS INTEGER) AS late_min
  FROM schedule_days d LEFT JOIN work w USING (agent_id, date)
  LEFT JOIN by_agent g ON g.agent_id = d.agent_id
  LEFT JOIN activity_days a ON a.email = g.email_key AND a.business_date = d.date
  WHERE d.open_h + d.extra_h > 0
)
SELECT agent_id, date, first_work, first_login, late_min,
       CASE WHEN first_login IS NULL THEN 'Absent' WHEN late_min <= 0 THEN 'On Time' ELSE 'Tardy' END AS status,
       CASE WHEN first_login IS NOT NULL AND late_min > 0 THEN
         CASE WHEN late_min <= 3 THEN '1-3' WHEN late_min <= 5 THEN '4-5' WHEN late_min <= 10 THEN '6-10'
              WHEN late_min <= 30 THEN '11-30' WHEN late_min <= 60 THEN '31-60' ELSE '>60' END END AS band
FROM t"""

_SLOT_PRELUDE = f"WITH {CLEAN_STATES},\n{EMPLOYEE_DIRECTORIES},\n{SCHEDULE_ACTIVITIES},\n{SCHEDULE_SLOTS},\n{ACTIVITY_SLOTS}"

CONFIRMED_PRODUCTION = f"""{_SLOT_PRELUDE},
s AS (SELECT s.agent_id, g.email_key AS email, s.slot_start, coalesce(sum(minutes) FILTER (WHERE productive), 0) AS scheduled_min
      FROM schedule_slots s LEFT JOIN by_agent g ON g.agent_id = s.agent_id GROUP BY 1, 2, 3),
a AS (SELECT g.agent_id, a.email, a.slot_start, sum(a.seconds) AS actual_s FROM activity_slots a JOIN by_agent g ON g.email_key = a.email
      WHERE coalesce(a.productive, false) AND a.state NOT IN ('Offline', 'End of Shift') GROUP BY 1, 2, 3),
j AS (SELECT coalesce(s.agent_id, a.agent_id) AS agent_id, coalesce(s.slot_start, a.slot_start) AS slot_start,
             coalesce(s.scheduled_min, 0) AS scheduled_min, coalesce(a.actual_s, 0) / 60.0 AS actual_min
      FROM s FULL JOIN a ON s.agent_id = a.agent_id AND s.email IS NOT DISTINCT FROM a.email AND s.slot_start = a.slot_start)
SELECT agent_id, slot_start, scheduled_min, actual_min, actual_min - scheduled_min AS gap_min, least(scheduled_min, actual_min) AS confirmed_min
FROM j WHERE scheduled_min > 0 OR actual_min > 0"""

ADHERENCE_GAPS = f"""{_SLOT_PRELUDE},
s AS (SELECT agent_id, slot_start, CASE WHEN activity = 'Break' THEN 'break' WHEN activity = 'Lunch' THEN 'lunch' ELSE 'training' END AS class,
             sum(minutes) AS scheduled_min
      FROM schedule_slots WHERE activity IN ('Break', 'Lunch', 'Training', 'Coaching') GROUP BY 1, 2, 3),
a AS (SELECT g.agent_id, a.slot_start, CASE WHEN state = 'Break' THEN 'break' WHEN state = 'Lunch' THEN 'lunch' ELSE 'training' END AS class,
             sum(a.seconds) / 60.0 AS actual_min
      FROM activity_slots a JOIN by_agent g ON g.email_key = a.email
      WHERE state IN ('Break', 'Lunch', 'Training', 'Coaching', 'Meeting') GROUP BY 1, 2, 3),
j AS (SELECT coalesce(s.agent_id, a.agent_id) AS agent_id, coalesce(s.slot_start, a.slot_start) AS slot_start, coalesce(s.class, a.class) AS class,
             coalesce(s.scheduled_min, 0) AS scheduled_min, coalesce(a.actual_min, 0) AS actual_min
      FROM s FULL JOIN a ON s.agent_id = a.agent_id AND s.slot_start = a.slot_start AND s.class = a.class)
SELECT agent_id, slot_start, class, scheduled_min, actual_min, actual_min - scheduled_min AS gap_min,
       CASE WHEN actual_min - scheduled_min > 2 THEN 'Over' WHEN actual_min - scheduled_min < -2 THEN 'Under' ELSE 'Matched' END AS label
FROM j WHERE scheduled_min > 0 OR actual_min > 0"""

_REQS = SLOT_REQUIREMENTS.replace("WITH p AS (", "p AS (", 1).replace(
    "\nSELECT *, sum(", ",\nreqs AS (SELECT *, sum(", 1) + ")"

INTERVAL_COMPLIANCE_BODY = f"""{_SLOT_PRELUDE},
{_REQS},
produced AS (
  SELECT e.lob, e.site, a.slot_start,
         coalesce(sum(a.seconds) FILTER (WHERE coalesce(a.productive, false) AND a.state NOT IN ('Offline', 'End of Shift')), 0) / 3600.0 AS productive_h,
         coalesce(sum(a.seconds) FILTER (WHERE a.state = 'Available'), 0) / 3600.0 AS idle_h
  FROM activity_slots a JOIN by_email e ON e.email_key = a.email GROUP BY 1, 2, 3
),
ic AS (
  SELECT r.lob, r.site, r.slot_start, r.required_h, coalesce(p.productive_h, 0) AS productive_h, coalesce(p.idle_h, 0) AS idle_h
  FROM reqs r LEFT JOIN produced p ON p.lob = r.lob AND p.site = r.site AND p.slot_start = r.slot_start
  WHERE r.site <> 'ALL'
)"""

INTERVAL_COMPLIANCE = f"""{INTERVAL_COMPLIANCE_BODY}
SELECT lob, site, slot_start, required_h, productive_h, idle_h,
       CASE WHEN productive_h <> 0 THEN (productive_h - idle_h) / productive_h END AS occupancy,
       CASE WHEN required_h <> 0 THEN productive_h / required_h END AS attainment,
       CASE WHEN required_h <> 0 THEN productive_h / required_h END >= 1 AS met,
       productive_h * 2 AS heads
FROM ic"""

BILLABLE_HOURS_DAILY = f"""{INTERVAL_COMPLIANCE_BODY},
fc AS (SELECT lob, slot_start, forecast_h FROM reqs WHERE site = 'ALL'),
al0 AS (
  SELECT i.lob, i.site, i.slot_start, coalesce(i.required_h, 0) AS plan_h, i.productive_h,
         coalesce(f.forecast_h, sum(coalesce(i.required_h, 0)) OVER w) AS forecast,
         sum(coalesce(i.required_h, 0)) OVER w AS total_plan,
         sum(CASE WHEN i.site <> 'Home' THEN coalesce(i.required_h, 0) ELSE 0 END) OVER w AS other_plan
  FROM ic i LEFT JOIN fc f ON f.lob = i.lob AND f.slot_start = i.slot_start
  WINDOW w AS (PARTITION BY i.lob, i.slot_start)
),
al AS (
  SELECT *, CASE
      WHEN forecast - total_plan >= 0 THEN CASE WHEN total_plan > 0 THEN plan_h + (forecast - total_plan) * plan_h / total_plan ELSE plan_h END
      WHEN site = 'Home' THEN greatest(plan_h - greatest((total_plan - forecast) - other_plan, 0), 0)
      WHEN (total_plan - forecast) <= other_plan THEN greatest(plan_h - CASE WHEN other_plan > 0 THEN (total_plan - forecast) * plan_h / other_plan ELSE 0 END, 0)
      ELSE 0 END AS allocated_h
  FROM al0
),
b AS (
  SELECT *, least(allocated_h, productive_h) AS base_h, greatest(productive_h - allocated_h, 0) AS excess_h FROM al
),
b2 AS (
  SELECT *, sum(allocated_h - base_h) OVER w AS shortfall, sum(excess_h) OVER w AS total_excess FROM b
  WINDOW w AS (PARTITION BY lob, slot_start)
)
SELECT CAST(slot_start AS DATE) AS date, lob, site, sum(allocated_h) AS allocated_h, sum(productive_h) AS produced_h,
       sum(base_h + CASE WHEN total_excess > 0 THEN least(shortfall * excess_h / total_excess, excess_h) ELSE 0 END) AS billable_h
FROM b2 GROUP BY 1, 2, 3"""

_KPI_LONG = KPI_SUMMARY.replace("WITH ", "", 1)
TARGET_ATTAINMENT = f"""WITH {_KPI_LONG.replace("\nSELECT b.lob, b.week_start, b.volume, k.aht,", ",\nsummary AS (SELECT b.lob, b.week_start, b.volume, k.aht,", 1)}),
lng AS (
  SELECT lob, week_start, 'AHT' AS metric, aht AS value FROM summary UNION ALL
  SELECT lob, week_start, 'NPS', nps FROM summary UNION ALL
  SELECT lob, week_start, 'DUET', duet FROM summary UNION ALL
  SELECT lob, week_start, 'LC', long_rate FROM summary
),
st AS (SELECT DISTINCT * FROM kpi_settings),
pick AS (
  SELECT lob, week_start, metric, value, target, weight, band_lower, band_score FROM (
    SELECT l.lob, l.week_start, l.metric, l.value, s.target, s.weight, s.band_lower, s.band_score,
           row_number() OVER (PARTITION BY l.lob, l.week_start, l.metric ORDER BY s.effective_date DESC NULLS LAST) AS rn
    FROM lng l LEFT JOIN st s ON s.lob = l.lob AND s.metric = l.metric AND s.effective_date <= l.week_start + 6)
  WHERE rn = 1
),
att AS (
  SELECT *, CASE WHEN value IS NULL OR target IS NULL THEN NULL
                 WHEN metric IN ('AHT', 'LC') THEN CASE WHEN value <> 0 THEN least(1, target / value) END
                 ELSE CASE WHEN target <> 0 THEN least(1, value / target) END END AS attainment
  FROM pick
)
SELECT lob, week_start, metric, value, target, weight, attainment, attainment >= 1 AS met FROM att"""

SCORE_BANDS = TARGET_ATTAINMENT.replace(
    "SELECT lob, week_start, metric, value, target, weight, attainment, attainment >= 1 AS met FROM att",
    """SELECT lob, week_start, metric, value,
       CASE WHEN value IS NULL OR band_lower IS NULL OR band_score IS NULL THEN NULL ELSE
         (SELECT arg_max(p.sc, p.lo) FROM (SELECT unnest(band_lower) AS lo, unnest(band_score) AS sc) p WHERE p.lo <= value) END AS score
FROM att""",
)

NPS_TIERS = f"""WITH {CONTACT_ROWS},
g AS (
  SELECT email, CAST(date_trunc('month', CAST(joined AS DATE)) AS DATE) AS month,
         sum(round_even(coalesce(promoter_rate, 0) * surveys, 0)) FILTER (WHERE surveys > 0) AS p,
         sum(round_even(coalesce(detractor_rate, 0) * surveys, 0)) FILTER (WHERE surveys > 0) AS d,
         sum(surveys) FILTER (WHERE surveys > 0) AS s
  FROM crow GROUP BY 1, 2
)
SELECT email, month, CASE WHEN s > 0 THEN 100.0 * (p - d) / s END AS nps,
       CASE WHEN s > 0 THEN CASE WHEN 100.0 * (p - d) / s >= 75 THEN 'Q1' WHEN 100.0 * (p - d) / s >= 50 THEN 'Q2'
                                 WHEN 100.0 * (p - d) / s >= 25 THEN 'Q3' ELSE 'Q4' END END AS tier
FROM g"""

STATE_ALERTS_BATCH = f"""WITH {CLEAN_STATES}
SELECT email, state, start, seconds, rule FROM (
  SELECT *, CASE
      WHEN state = 'Break' AND coalesce(active_contacts, 0) = 0 AND seconds > 900 THEN 'long break'
      WHEN state = 'Lunch' AND coalesce(active_contacts, 0) = 0 AND seconds > 3600 THEN 'long lunch'
      WHEN state = 'Available' AND coalesce(active_contacts, 0) = 0 AND seconds > 1800 THEN 'long available'
      WHEN state = 'Offline' AND coalesce(active_contacts, 0) > 0 AND seconds > 600 THEN 'offline with work'
      WHEN state IN ('Coaching', 'Training') THEN 'coaching or training' END AS rule
  FROM clean_states) WHERE rule IS NOT NULL"""

LIVE_STATE_COUNTS_BATCH = f"""WITH {CLEAN_STATES},
{EMPLOYEE_DIRECTORIES},
{ACTIVITY_SLOTS}
SELECT slot_start AS window_start, p.site, coalesce(e.lob, 'Unknown') AS lob,
       CASE WHEN coalesce(active_contacts, 0) > 0 THEN 'Available' ELSE state END AS state,
       count(DISTINCT email) AS agents
FROM activity_pieces p LEFT JOIN by_email e ON e.email_key = p.email
GROUP BY 1, 2, 3, 4"""

ROSTER_FRACTIONS = f"""WITH {SCHEDULE_ACTIVITIES},
{SCHEDULE_DAYS},
d AS (
  SELECT *, open_h + extra_h + training_h AS work,
         CASE WHEN coalesce(first_activity = 'Off', false) AND open_h + extra_h + training_h + leave_h + ncns_h = 0 THEN 0.0
              WHEN open_h + extra_h + training_h + leave_h + ncns_h < 6 THEN 0.5 ELSE 1.0 END AS scheduled
  FROM schedule_days
),
e AS (
  SELECT *, CASE WHEN leave_h > 0 AND work = 0 THEN scheduled WHEN leave_h > 0 THEN 0.5 ELSE 0.0 END AS planned,
            CASE WHEN ncns_h > 0 AND work = 0 THEN scheduled WHEN ncns_h > 0 THEN 0.5 ELSE 0.0 END AS unplanned
  FROM d
)
SELECT agent_id, date, scheduled, greatest(scheduled - planned - unplanned, 0) AS presented, planned, unplanned FROM e"""

SCHEDULE_VERSION_AUDIT = f"""WITH {SCHEDULE_ACTIVITIES},
cover AS (SELECT DISTINCT file, agent_id, day, generation_time FROM parsed),
gens AS (SELECT file, max(footer) AS generation_time FROM marked GROUP BY file)
SELECT g.file, g.generation_time, count(c.file) AS agent_days,
       count(c.file) FILTER (WHERE w.file = c.file) AS winning_agent_days
FROM gens g LEFT JOIN cover c ON c.file = g.file LEFT JOIN winning_file w ON w.agent_id = c.agent_id AND w.day = c.day
GROUP BY 1, 2"""

PAYROLL_MARKS = f"""WITH {EMPLOYEE_DIRECTORIES},
s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, month ORDER BY unit DESC, d01 DESC, d02 DESC, d03 DESC, d04 DESC, d05 DESC,
             d06 DESC, d07 DESC, d08 DESC, d09 DESC, d10 DESC, d11 DESC, d12 DESC, d13 DESC, d14 DESC, d15 DESC, d16 DESC, d17 DESC,
             d18 DESC, d19 DESC, d20 DESC, d21 DESC, d22 DESC, d23 DESC, d24 DESC, d25 DESC, d26 DESC, d27 DESC, d28 DESC, d29 DESC,
             d30 DESC, d31 DESC, full_name DESC, employee_type DESC, ot_type DESC) AS rn
    FROM (SELECT DISTINCT * FROM payroll_sheet)) WHERE rn = 1
),
cells AS (
  SELECT employee_id, month, CAST(month AS DATE) + CAST(n - 1 AS INTEGER) AS day, cell
  FROM (SELECT employee_id, month, unnest(range(1, 32)) AS n,
               unnest([d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20,
                       d21, d22, d23, d24, d25, d26, d27, d28, d29, d30, d31]) AS cell FROM s)
  WHERE cell IS NOT NULL AND date_trunc('month', CAST(month AS DATE) + CAST(n - 1 AS INTEGER)) = date_trunc('month', CAST(month AS DATE))
    AND employee_id IN (SELECT employee_id FROM emp)
),
m AS (SELECT employee_id, month, day, regexp_extract(upper(trim(cell)), '^([A-Z]+)', 1) AS mark FROM cells)
SELECT employee_id, day, mark, count(*) FILTER (WHERE mark IN ('PR', 'NM', 'PH', 'HO')) OVER (PARTITION BY employee_id, month) AS working_days FROM m"""

OT_DAYS = f"""{ROSTER_DAYS},
reg AS (SELECT DISTINCT * FROM ot_register WHERE "end" IS NOT NULL AND start IS NOT NULL),
prev AS (SELECT employee_id, day + 1 AS cal_day, bool_or(CAST(shift_end AS DATE) > day) AS overnight FROM roster_days GROUP BY 1, 2),
r AS (
  SELECT g.*, CASE WHEN coalesce(p.overnight, false) AND hour(g.start) < 14 THEN CAST(g.start AS DATE) - 1 ELSE CAST(g.start AS DATE) END AS business_day
  FROM reg g LEFT JOIN prev p ON p.employee_id = g.employee_id AND p.cal_day = CAST(g.start AS DATE)
),
worked AS (SELECT employee_id, day AS business_day, bool_or(is_shift) AS rostered FROM roster_days GROUP BY 1, 2),
ot_days AS (
  SELECT r.employee_id, r.business_day, CASE WHEN coalesce(w.rostered, false) THEN 'Regular' ELSE 'PO' END AS ot_type,
         sum(date_diff('second', r.start, r."end")) / 3600.0 AS registered_h,
         string_agg(strftime(r.start, '%H:%M') || '-' || strftime(r."end", '%H:%M'), ', ' ORDER BY r.start, r."end") AS ranges,
         bool_or(coalesce(lower(regexp_replace(r.confirmation, '\\s+', '', 'g')) IN ('yes', 'y'), false)) AS confirmed
  FROM r LEFT JOIN worked w ON w.employee_id = r.employee_id AND w.business_day = r.business_day
  GROUP BY r.employee_id, r.business_day, w.rostered
)"""

OVERTIME_REGISTER_DAYS = f"WITH {OT_DAYS}\nSELECT * FROM ot_days"

HOLIDAY_OVERTIME = f"""WITH {OT_DAYS}
SELECT employee_id, day, 'Holiday' AS ot_type, max(paid_h) AS registered_h
FROM roster_days rd
WHERE day IN (DATE '2026-03-20', DATE '2026-04-03') AND is_shift
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.employee_id = rd.employee_id AND r.business_day = rd.day)
GROUP BY employee_id, day"""

RECONCILE_OVERTIME = f"""WITH {OT_DAYS},
paid AS ({PAYROLL_OVERTIME.replace("WITH s AS", "WITH s2 AS").replace("FROM s)", "FROM s2)")})
SELECT coalesce(o.employee_id, p.employee_id) AS employee_id, coalesce(o.business_day, p.day) AS day, o.registered_h, p.paid_h, p.pay_status,
       CASE WHEN o.employee_id IS NOT NULL AND p.employee_id IS NOT NULL THEN 'both' WHEN o.employee_id IS NOT NULL THEN 'register only' ELSE 'payroll only' END AS side
FROM ot_days o FULL JOIN paid p ON o.employee_id = p.employee_id AND o.business_day = p.day"""

INFER_SWAPS = """WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, week_start
           ORDER BY published_at DESC, mon DESC, tue DESC, wed DESC, thu DESC, fri DESC, sat DESC, sun DESC) AS rn
  FROM (SELECT DISTINCT * FROM roster_weeks)
),
j AS (
  SELECT a.employee_id, a.week_start,
         list_filter([
           CASE WHEN nullif(upper(trim(a.mon)), '') IS DISTINCT FROM nullif(upper(trim(b.mon)), '') THEN 'mon' END,
           CASE WHEN nullif(upper(trim(a.tue)), '') IS DISTINCT FROM nullif(upper(trim(b.tue)), '') THEN 'tue' END,
           CASE WHEN nullif(upper(trim(a.wed)), '') IS DISTINCT FROM nullif(upper(trim(b.wed)), '') THEN 'wed' END,
           CASE WHEN nullif(upper(trim(a.thu)), '') IS DISTINCT FROM nullif(upper(trim(b.thu)), '') THEN 'thu' END,
           CASE WHEN nullif(upper(trim(a.fri)), '') IS DISTINCT FROM nullif(upper(trim(b.fri)), '') THEN 'fri' END,
           CASE WHEN nullif(upper(trim(a.sat)), '') IS DISTINCT FROM nullif(upper(trim(b.sat)), '') THEN 'sat' END,
           CASE WHEN nullif(upper(trim(a.sun)), '') IS DISTINCT FROM nullif(upper(trim(b.sun)), '') THEN 'sun' END], lambda x: x IS NOT NULL) AS days
  FROM p a JOIN p b ON a.employee_id = b.employee_id AND a.week_start = b.week_start AND a.rn = 1 AND b.rn = 2
)
SELECT employee_id, week_start, array_to_string(days, ',') AS changed_days,
       CASE WHEN len(days) = 7 THEN 'Full' WHEN len(days) = 0 THEN 'None' ELSE 'Days' END AS kind
FROM j"""

SWAP_CHAINS = """WITH RECURSIVE e AS (
  SELECT DISTINCT request_date AS d, agent_id AS a, partner_agent_id AS b FROM roster_requests
  WHERE status = 'Approved' AND upper(trim(request_type)) = 'SWAP' AND agent_id IS NOT NULL AND partner_agent_id IS NOT NULL
),
u AS (SELECT d, a, b FROM e UNION SELECT d, b, a FROM e),
reach(d, src, dst) AS (
  SELECT d, a, a FROM u
  UNION
  SELECT r.d, r.src, u.b FROM reach r JOIN u ON u.d = r.d AND u.a = r.dst
),
comp AS (SELECT d, src AS agent_id, min(dst) AS component_id FROM reach GROUP BY 1, 2),
sizes AS (SELECT d, component_id, count(*) AS size FROM comp GROUP BY 1, 2),
steps AS (
  SELECT d, x AS agent_id, count(*) AS steps FROM (
    SELECT request_date AS d, unnest(list_distinct([agent_id, partner_agent_id])) AS x FROM roster_requests
    WHERE status = 'Approved' AND upper(trim(request_type)) = 'SWAP' AND agent_id IS NOT NULL AND partner_agent_id IS NOT NULL)
  GROUP BY 1, 2
)
SELECT c.d AS request_date, c.agent_id, c.component_id, s.size, coalesce(t.steps, 0) AS steps
FROM comp c JOIN sizes s USING (d, component_id) LEFT JOIN steps t ON t.d = c.d AND t.agent_id = c.agent_id"""

ALL_SQL.update({
    "business_date_assignment": BUSINESS_DATE_ASSIGNMENT,
    "activity_day_build": ACTIVITY_DAY_BUILD,
    "daily_exceptions": DAILY_EXCEPTIONS,
    "daily_conformance": DAILY_CONFORMANCE,
    "shift_discrepancies": SHIFT_DISCREPANCIES,
    "tardiness": TARDINESS,
    "confirmed_production": CONFIRMED_PRODUCTION,
    "adherence_gaps": ADHERENCE_GAPS,
    "interval_compliance": INTERVAL_COMPLIANCE,
    "billable_hours_daily": BILLABLE_HOURS_DAILY,
    "target_attainment": TARGET_ATTAINMENT,
    "score_bands": SCORE_BANDS,
    "nps_tiers": NPS_TIERS,
    "roster_fractions": ROSTER_FRACTIONS,
    "schedule_version_audit": SCHEDULE_VERSION_AUDIT,
    "payroll_marks": PAYROLL_MARKS,
    "overtime_register_days": OVERTIME_REGISTER_DAYS,
    "holiday_overtime": HOLIDAY_OVERTIME,
    "reconcile_overtime": RECONCILE_OVERTIME,
    "infer_swaps": INFER_SWAPS,
    "swap_chains": SWAP_CHAINS,
})


SLOT_HEADS_BODY = f"""{_SLOT_PRELUDE},
sh AS (
  SELECT coalesce(g.lob, 'Unknown') AS lob, s.slot_start,
         CASE WHEN activity IN ('Open Time', 'Extra Hours') THEN 'open' WHEN activity = 'Break' THEN 'break' WHEN activity = 'Lunch' THEN 'lunch'
              WHEN activity IN ('Training', 'Coaching') THEN 'training' WHEN activity IN ('Annual Leave', 'Sick Leave') THEN 'leave'
              WHEN activity = 'NCNS' THEN 'ncns' END AS class,
         sum(minutes) / 60.0 * 2 AS scheduled_heads
  FROM schedule_slots s LEFT JOIN by_agent g ON g.agent_id = s.agent_id GROUP BY 1, 2, 3
),
ah AS (
  SELECT lob, slot_start,
         CASE WHEN coalesce(productive, false) AND state NOT IN ('Offline', 'End of Shift') THEN 'open' WHEN state = 'Break' THEN 'break'
              WHEN state = 'Lunch' THEN 'lunch' WHEN state IN ('Training', 'Coaching', 'Meeting') THEN 'training' END AS class,
         sum(seconds) / 3600.0 * 2 AS actual_heads
  FROM activity_slots GROUP BY 1, 2, 3
),
lobs AS (SELECT lob FROM sh WHERE class IS NOT NULL UNION SELECT lob FROM ah WHERE class IS NOT NULL),
grid AS (
  SELECT lob, class, slot_start FROM lobs,
    (SELECT unnest(['open', 'break', 'lunch', 'training', 'leave', 'ncns']) AS class),
    (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-04-12 23:30:00', INTERVAL 30 MINUTE)) AS slot_start)
),
heads AS (
  SELECT g.lob, g.slot_start, g.class, coalesce(sh.scheduled_heads, 0) AS scheduled_heads, coalesce(ah.actual_heads, 0) AS actual_heads
  FROM grid g LEFT JOIN sh USING (lob, slot_start, class) LEFT JOIN ah USING (lob, slot_start, class)
)"""

SLOT_HEADS = f"{SLOT_HEADS_BODY}\nSELECT * FROM heads"

COVERAGE_FORECAST = f"""{SLOT_HEADS_BODY},
{_REQS},
rq AS (SELECT lob, slot_start, max(all_site_required_h) * 2 AS required_heads FROM reqs GROUP BY 1, 2),
c AS (SELECT r.lob, r.slot_start, r.required_heads, coalesce(h.scheduled_heads, 0) AS s
      FROM rq r LEFT JOIN heads h ON h.lob = r.lob AND h.slot_start = r.slot_start AND h.class = 'open')
SELECT lob, slot_start, required_heads, s AS scheduled_heads,
       CASE WHEN required_heads <> 0 THEN s / required_heads END AS coverage,
       CASE WHEN required_heads <> 0 THEN s * 0.9 / required_heads END AS coverage_after,
       ceil(round(s * 0.1 / 0.5, 9)) * 0.5 AS lost_heads,
       ceil(round((s * 0.9 - required_heads) / 0.5, 9)) * 0.5 AS surplus
FROM c"""

LIVE_STAFFING_GAP = f"""WITH {CLEAN_STATES},
{EMPLOYEE_DIRECTORIES},
{ACTIVITY_SLOTS},
{_REQS},
pres AS (
  SELECT p.slot_start, p.site, coalesce(e.lob, 'Unknown') AS lob, p.email,
         coalesce(p.productive, false) AND p.state NOT IN ('Offline', 'End of Shift', 'Break', 'Lunch') AS active
  FROM activity_pieces p LEFT JOIN by_email e ON e.email_key = p.email
),
per AS (SELECT slot_start, site, lob, count(DISTINCT email) FILTER (WHERE active) AS a, count(DISTINCT email) AS seen FROM pres GROUP BY 1, 2, 3)
SELECT r.lob, r.site, r.slot_start, coalesce(p.a, 0) AS active_heads, coalesce(p.seen - p.a, 0) AS inactive_heads,
       r.required_h * 2 AS required_heads, coalesce(p.a, 0) - r.required_h * 2 AS gap,
       CASE WHEN r.required_h * 2 <> 0 THEN coalesce(p.a, 0) / (r.required_h * 2) END AS coverage
FROM reqs r LEFT JOIN per p ON p.lob = r.lob AND p.site = r.site AND p.slot_start = r.slot_start
WHERE r.site <> 'ALL'"""

REST_COMPLIANCE = f"""WITH {CLEAN_STATES},
r AS (
  SELECT *, lag(state) OVER w AS pstate, lag("end") OVER w AS pend FROM clean_states WHERE state IN ('Break', 'Lunch')
  WINDOW w AS (PARTITION BY email ORDER BY start NULLS FIRST, "end" NULLS FIRST, state NULLS FIRST, queue NULLS FIRST,
               active_contacts NULLS FIRST, productive NULLS FIRST, site NULLS FIRST)
),
m AS (
  SELECT *, sum(CASE WHEN pend IS NULL OR pstate <> state OR epoch_us(start) - epoch_us(pend) > 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY email ORDER BY start NULLS FIRST, "end" NULLS FIRST, state NULLS FIRST, queue NULLS FIRST,
                    active_contacts NULLS FIRST, productive NULLS FIRST, site NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
),
s AS (SELECT email, sid, min(start) AS s0, any_value(state) AS state, sum(seconds) AS secs FROM m GROUP BY email, sid HAVING sum(seconds) >= 60),
x AS (SELECT *, greatest(secs / 60.0 - CASE WHEN state = 'Break' THEN 15 ELSE 60 END, 0) AS excess FROM s)
SELECT email, CAST(s0 AS DATE) AS date, state,
       CAST(row_number() OVER (PARTITION BY email, CAST(s0 AS DATE), state ORDER BY s0) AS INTEGER) AS session_no,
       secs / 60.0 AS minutes, excess AS excess_min,
       CASE WHEN excess = 0 THEN 'none' WHEN excess <= 1 THEN '<=1' WHEN excess <= 5 THEN '<=5' WHEN excess <= 10 THEN '<=10' ELSE '>10' END AS band
FROM x"""

AVOIDANCE_EPISODES = f"""{_SLOT_PRELUDE},
n AS (
  SELECT *, lead(state) OVER w AS nstate, lead(start) OVER w AS nstart, lead(productive) OVER w AS nprod FROM clean_states
  WINDOW w AS (PARTITION BY email ORDER BY start NULLS FIRST, "end" NULLS FIRST, state NULLS FIRST, queue NULLS FIRST,
               active_contacts NULLS FIRST, productive NULLS FIRST, site NULLS FIRST)
),
ex AS (SELECT DISTINCT g.email_key AS email, s.slot_start FROM schedule_slots s JOIN by_agent g ON g.agent_id = s.agent_id
       WHERE s.activity IN ('Break', 'Lunch', 'Training', 'Coaching'))
SELECT n.email, n.start AS away_start, n.seconds AS away_s FROM n
WHERE n.state IN ('Away', 'Not Responding') AND n.nstate = 'Available' AND n.nstart = n."end"
  AND coalesce(n.productive, false) AND coalesce(n.nprod, false) AND n.seconds >= 60
  AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.email = n.email AND ex.slot_start = time_bucket(INTERVAL 30 MINUTE, n.start))"""

EFFECTIVE_SHIFT = f"""WITH {ROSTER_DAYS},
ch AS (
  SELECT agent_id, day, new_code, submitted_at FROM (
    SELECT agent_id, request_date AS day,
           CASE WHEN nullif(upper(trim(requested_shift)), '') IN ('OFF', 'WO', '-') THEN 'OFF' ELSE nullif(upper(trim(requested_shift)), '') END AS new_code,
           submitted_at,
           row_number() OVER (PARTITION BY agent_id, request_date ORDER BY submitted_at DESC,
             (CASE WHEN nullif(upper(trim(requested_shift)), '') IN ('OFF', 'WO', '-') THEN 'OFF' ELSE nullif(upper(trim(requested_shift)), '') END) DESC NULLS LAST) AS rn
    FROM roster_requests WHERE status = 'Approved' AND upper(trim(request_type)) = 'SHIFT CHANGE' AND agent_id IS NOT NULL)
  WHERE rn = 1
),
moved AS (
  SELECT c.agent_id,
         CASE WHEN regexp_full_match(c.new_code, '\\d{{4}}-\\d{{4}}')
                   AND CAST(c.day AS TIMESTAMP) + to_seconds(CAST(substr(c.new_code, 1, 2) AS INTEGER) * 3600 + CAST(substr(c.new_code, 3, 2) AS INTEGER) * 60) < p.prev_end
              THEN c.day + 1 ELSE c.day END AS day,
         c.new_code, c.submitted_at
  FROM ch c LEFT JOIN (SELECT agent_id, day + 1 AS day, shift_end AS prev_end FROM roster_days WHERE agent_id IS NOT NULL) p
    ON p.agent_id = c.agent_id AND p.day = c.day
),
pick AS (SELECT agent_id, day, new_code FROM (SELECT *, row_number() OVER (PARTITION BY agent_id, day ORDER BY submitted_at DESC, new_code DESC NULLS LAST) AS rn FROM moved) WHERE rn = 1),
e AS (SELECT r.agent_id, r.day, coalesce(p.new_code, r.code) AS code FROM roster_days r LEFT JOIN pick p ON p.agent_id = r.agent_id AND p.day = r.day
      WHERE r.agent_id IS NOT NULL),
b AS (SELECT *, coalesce(regexp_full_match(code, '\\d{{4}}-\\d{{4}}'), false) AS sh,
             try_cast(substr(code, 1, 2) AS INTEGER) * 3600 + try_cast(substr(code, 3, 2) AS INTEGER) * 60 AS s,
             try_cast(substr(code, 6, 2) AS INTEGER) * 3600 + try_cast(substr(code, 8, 2) AS INTEGER) * 60 AS e2 FROM e)
SELECT agent_id, day, code,
       CASE WHEN sh THEN CAST(day AS TIMESTAMP) + to_seconds(s) END AS shift_start,
       CASE WHEN sh THEN CAST(day AS TIMESTAMP) + to_seconds(CASE WHEN e2 <= s THEN e2 + 86400 ELSE e2 END) END AS shift_end,
       CASE WHEN sh THEN CASE WHEN (CASE WHEN e2 <= s THEN e2 + 86400 ELSE e2 END) - s = 32400 THEN 8.0
                              ELSE ((CASE WHEN e2 <= s THEN e2 + 86400 ELSE e2 END) - s) / 3600.0 END ELSE 0.0 END AS paid_h
FROM b"""

HEADCOUNT_FLOWS = f"""WITH {HEADCOUNT_BASE},
wk AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM hc WHERE CAST(date_trunc('week', day) AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-04-06'),
g AS (
  SELECT week_start, site, lob,
         count(DISTINCT employee_id) FILTER (WHERE isodow(day) = 1 AND status = 'Active') AS opening,
         count(DISTINCT employee_id) FILTER (WHERE isodow(day) = 7 AND status = 'Active') AS closing
  FROM wk GROUP BY 1, 2, 3
),
leavers AS (
  SELECT c.employee_id, c.last_working_day AS day, c.site, c.lob, c.exit_type FROM current_emp c
  WHERE c.last_working_day IS NOT NULL AND c.last_working_day + 1 BETWEEN DATE '2026-03-02' AND DATE '2026-04-12'
),
lv AS (
  SELECT l.employee_id, CAST(date_trunc('week', l.day + 1) AS DATE) AS week_start, l.site, coalesce(ch.lob, l.lob) AS lob, l.exit_type
  FROM leavers l ASOF LEFT JOIN chg ch ON l.employee_id = ch.employee_id AND l.day >= ch.effective_date
),
x AS (
  SELECT week_start, site, lob,
         count(DISTINCT employee_id) FILTER (WHERE exit_type = 'Voluntary') AS voluntary,
         count(DISTINCT employee_id) FILTER (WHERE exit_type = 'Involuntary') AS involuntary,
         count(DISTINCT employee_id) FILTER (WHERE exit_type = 'Transfer') AS transfers
  FROM lv GROUP BY 1, 2, 3
)
SELECT g.week_start, g.site, g.lob, g.opening, g.closing, coalesce(x.voluntary, 0) AS voluntary,
       coalesce(x.involuntary, 0) AS involuntary, coalesce(x.transfers, 0) AS transfers
FROM g LEFT JOIN x USING (week_start, site, lob)"""

ATTENDANCE_CODE = f"""{_DAILY_PRELUDE},
{ACTIVITY_DAYS},
{ROSTER_DAYS},
{APPROVED_LEAVE},
ov AS (
  SELECT r.agent_id, r.day,
         CASE WHEN l.request_code IS NOT NULL AND coalesce(r.code <> 'OFF', true) THEN l.request_code ELSE r.code END AS final_code
  FROM roster_days r LEFT JOIN leave l ON r.agent_id = l.agent_id AND r.day = l.day WHERE r.agent_id IS NOT NULL
),
{HEADCOUNT_BASE.replace(EMPLOYEE_DIRECTORIES + ",", "", 1)},
a AS (
  SELECT h.employee_id, h.day, o.final_code, d.first_start, coalesce(d.productive_s, 0) / 3600.0 AS productive_h
  FROM hc h JOIN current_emp c ON c.employee_id = h.employee_id
  LEFT JOIN ov o ON o.agent_id = c.agent_id AND o.day = h.day
  LEFT JOIN activity_days d ON d.email = lower(trim(c.email)) AND d.business_date = h.day
  WHERE h.status = 'Active'
)
SELECT employee_id, day,
       CASE WHEN final_code IN ('AL', 'SL', 'CO', 'HAL', 'HSL') THEN final_code WHEN final_code = 'OFF' THEN 'WO'
            WHEN productive_h > 0 THEN 'PR' WHEN coalesce(regexp_full_match(final_code, '\\d{{4}}-\\d{{4}}'), false) AND first_start IS NULL THEN 'NCNS' END AS code
FROM a"""

PAYABLE_OVERTIME = f"""WITH {CLEAN_STATES},
{EMPLOYEE_DIRECTORIES},
{OT_DAYS},
prod AS (SELECT * FROM clean_states WHERE coalesce(productive, false) AND state NOT IN ('Offline', 'End of Shift') AND "end" > start),
ov AS (
  SELECT r.employee_id, r.business_day,
         sum(greatest(epoch_us(least(r."end", p."end")) - epoch_us(greatest(r.start, p.start)), 0)) / 3.6e9 AS productive_h
  FROM r JOIN current_emp c ON c.employee_id = r.employee_id
  JOIN prod p ON p.email = lower(trim(c.email)) AND p.start < r."end" AND p."end" > r.start
  GROUP BY 1, 2
),
o AS (
  SELECT d.*, coalesce(ov.productive_h, 0) AS ph FROM ot_days d LEFT JOIN ov USING (employee_id, business_day)
),
p1 AS (
  SELECT *, CASE WHEN ph = 0 THEN 0 ELSE round((round(ph / 0.25) * 0.25 + 0.25 * floor(
    CASE WHEN ph < registered_h THEN greatest(ph - 0.25 * floor(registered_h / 4), 0) ELSE registered_h END / 4)) / 0.5) * 0.5 END AS step1 FROM o
),
p2 AS (
  SELECT *, CASE WHEN confirmed THEN greatest(least(step1, registered_h, CASE WHEN registered_h >= 9 THEN registered_h - 1 ELSE registered_h END), 0) ELSE 0 END AS payable_h
  FROM p1
)
SELECT employee_id, business_day, ph AS productive_h, payable_h,
       least(payable_h, CASE WHEN ot_type = 'PO' THEN 12 ELSE 4 END) AS payroll_h,
       payable_h - least(payable_h, CASE WHEN ot_type = 'PO' THEN 12 ELSE 4 END) AS remainder_h
FROM p2"""

SCHEDULED_OVERTIME_RANGES = f"""WITH {SCHEDULE_ACTIVITIES},
t AS (SELECT * FROM activities WHERE start IS NOT NULL),
base AS (SELECT agent_id, day, min(start) AS os, max("end") AS oe FROM t WHERE activity <> 'Extra Hours' GROUP BY 1, 2),
hasopen AS (SELECT agent_id, day, bool_or(activity = 'Open Time') AS has_open FROM t GROUP BY 1, 2),
x AS (SELECT t.*, b.os, b.oe FROM t LEFT JOIN base b USING (agent_id, day) WHERE t.activity = 'Extra Hours'),
sums AS (
  SELECT agent_id, day, coalesce(sum(seconds) FILTER (WHERE "end" <= os), 0) / 3600.0 AS pre_ot_h,
         coalesce(sum(seconds) FILTER (WHERE start >= oe), 0) / 3600.0 AS post_ot_h
  FROM x GROUP BY 1, 2
),
isl AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR date_diff('second', pm, start) > 4800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY agent_id, day ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS island
  FROM (SELECT *, max("end") OVER (PARTITION BY agent_id, day ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM x)
),
merged AS (SELECT agent_id, day, min(start) AS s, max("end") AS e FROM isl GROUP BY agent_id, day, island),
rng AS (SELECT agent_id, day, string_agg(strftime(s, '%H%M') || '-' || strftime(e, '%H%M'), ', ' ORDER BY s, e) AS ranges FROM merged GROUP BY 1, 2)
SELECT s.agent_id, s.day AS date, s.pre_ot_h, s.post_ot_h, r.ranges,
       CASE WHEN coalesce(h.has_open, false) THEN 'Regular' ELSE 'PO' END AS ot_type
FROM sums s LEFT JOIN rng r USING (agent_id, day) LEFT JOIN hasopen h USING (agent_id, day)"""

ALL_SQL.update({
    "slot_heads": SLOT_HEADS,
    "coverage_forecast": COVERAGE_FORECAST,
    "rest_compliance": REST_COMPLIANCE,
    "avoidance_episodes": AVOIDANCE_EPISODES,
    "effective_shift": EFFECTIVE_SHIFT,
    "attendance_code": ATTENDANCE_CODE,
    "payable_overtime": PAYABLE_OVERTIME,
    "scheduled_overtime_ranges": SCHEDULED_OVERTIME_RANGES,
})


SURVEY_ANSWERS = """WITH a AS (SELECT * FROM survey_responses WHERE answer IS NOT NULL),
r AS (
  SELECT conversation_id,
         bool_or(lower(regexp_replace(answer, '\\s+', '', 'g')) = 'yes') FILTER (WHERE lower(trim(question)) = 'resolved') AS resolved,
         arg_max(answer, (answered_at, answer)) FILTER (WHERE lower(trim(question)) = 'comment') AS raw_comment
  FROM a GROUP BY conversation_id
)
SELECT conversation_id, resolved,
       nullif(trim(regexp_replace(regexp_replace(replace(replace(raw_comment, chr(13), ' '), chr(10), ' '), '^\\s*[•\\-]+', ''), '\\s+', ' ', 'g')), '') AS comment
FROM r"""

ALL_SQL["survey_answers"] = SURVEY_ANSWERS

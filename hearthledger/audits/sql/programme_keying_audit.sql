-- Giving that its line and its fund's account put under different programmes.
WITH keyed AS (
    SELECT designation, designation_type, count(*) AS line_count,
           coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount, max(session_no) AS latest_session_no
    FROM eligible_gift_lines WHERE designation_type <> ' ' GROUP BY ALL
), compared AS (
    SELECT keyed.*,
           bool_and((av_inst_type = 'TW') <> (designation_type = 'TW')
                    OR (av_inst_type IN ('MR', 'RU', 'SH')) <> (designation_type IN ('MR', 'RU', 'SH'))) AS category,
           bool_or(av_inst_type = 'RU') <> bool_or(designation_type = 'RU') AS underwriting
    FROM keyed JOIN account_master USING (designation) WHERE av_inst_type <> ' ' GROUP BY ALL
)
SELECT * EXCLUDE (category, underwriting),
       CASE WHEN category AND underwriting THEN 'both' WHEN category THEN 'category' ELSE 'underwriting' END AS mismatch
FROM compared WHERE category OR underwriting

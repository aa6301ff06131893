-- Each household's giving by programme, and its donor category.
WITH programmes AS (
    SELECT designation, list(av_inst_type) AS codes FROM account_master GROUP BY designation
), kinds AS (
    SELECT *,
           coalesce(list_has_any(codes, ['TW']), false) AS publication,
           coalesce(list_has_any(codes, ['MR', 'RU', 'SH']), false) AS radio
    FROM eligible_gift_lines
    LEFT JOIN programmes USING (designation)
), amounts AS (
    SELECT household_id,
           sum(designation_amt)::DECIMAL(28, 2) AS total_amt,
           coalesce(sum(designation_amt) FILTER (publication), 0)::DECIMAL(28, 2) AS publication_amt,
           coalesce(sum(designation_amt) FILTER (radio), 0)::DECIMAL(28, 2) AS radio_amt,
           coalesce(sum(designation_amt) FILTER (designation IS NOT NULL AND NOT publication AND NOT radio),
                    0)::DECIMAL(28, 2) AS institute_amt
    FROM kinds
    GROUP BY household_id
)
SELECT *,
       CASE WHEN total_amt IS NULL THEN 'Combo Institute'
            WHEN total_amt = publication_amt THEN 'Publication Only'
            WHEN total_amt = radio_amt THEN 'Radio Only'
            WHEN total_amt = institute_amt THEN 'Institute Only'
            WHEN publication_amt > greatest(radio_amt, institute_amt) THEN 'Combo Publication'
            WHEN radio_amt > greatest(publication_amt, institute_amt) THEN 'Combo Radio'
            ELSE 'Combo Institute'
       END AS donor_category
FROM amounts

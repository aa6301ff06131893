-- The lines that count as giving, with household and account class.
SELECT session_no, gift_no, donor_id, household_id, sa_id_type, gift_dt, fiscal_year,
       designation, designation_type, designation_amt, av_fasb_type
FROM counted_lines

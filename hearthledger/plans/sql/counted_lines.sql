-- The lines that count as giving, with every column of their gift and line.
SELECT g.*, c.sa_id_type, c.donor_id, c.household_id,
       year(g.gift_dt + INTERVAL 6 MONTH)::INT AS fiscal_year,
       l.designation, l.intv_cd, l.motivation_cd, l.designation_pct,
       l.av_inst_type AS designation_type, l.des_pct_amt AS designation_amt, a.av_fasb_type
FROM gift_details g
JOIN credited_gifts c USING (session_no, gift_no)
LEFT JOIN gift_designations l USING (session_no, gift_no)
LEFT JOIN account_master a USING (designation)
WHERE adjustment_flg = 'N' AND business_unit = 'ORG' AND institution = 'ORG' AND gift_amt_entry > 0
  AND av_fasb_type IS DISTINCT FROM '4'

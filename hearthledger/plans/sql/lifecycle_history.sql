-- The lines that shape the lifecycle: those with an account class and a date that has passed.
SELECT * FROM eligible_gift_lines WHERE av_fasb_type IS NOT NULL AND gift_dt <= DATE '2025-11-15'

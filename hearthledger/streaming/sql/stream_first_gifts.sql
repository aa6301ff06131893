-- Each household's first gift, once all gifts have arrived.
SELECT * FROM household_first_gift

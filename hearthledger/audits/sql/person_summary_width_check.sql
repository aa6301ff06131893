-- Person summary values that are longer than their column's declared width.
WITH widths(column_name, declared_width) AS (
    VALUES ('emplid', 11), ('household_id', 22), ('state', 6), ('postal', 5), ('country', 3), ('gender', 1),
           ('marital_status', 1), ('spouse_emplid', 11), ('constituent_types', 10), ('service_indicators', 200),
           ('involvement_codes', 200), ('source_code', 12)
), cells AS (
    UNPIVOT (SELECT emplid AS person, * EXCLUDE (territory, birthdate, age, dt_of_death) FROM person_summary)
    ON COLUMNS(* EXCLUDE (person)) INTO NAME column_name VALUE text
)
SELECT person AS emplid, column_name, declared_width, length(text)::INT AS actual_length
FROM cells
JOIN widths USING (column_name)
WHERE length(text) > declared_width

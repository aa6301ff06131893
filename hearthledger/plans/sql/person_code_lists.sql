-- Every person's three code lists, shortened where they pass 4,000 bytes.
WITH listed AS (
    SELECT emplid, code_set, code, row_number() OVER (PARTITION BY emplid, code_set ORDER BY code) AS place
    FROM crm_person_codes
    WHERE code IS NOT NULL
      AND CASE code_set
              WHEN 'TYPE' THEN past_flg <> 'N'
              WHEN 'SERVICE' THEN end_dt IS NULL OR end_dt < start_dt
              WHEN 'INVOLVEMENT' THEN category = 'STEW' AND (end_dt IS NULL OR end_dt < start_dt)
          END
), measured AS (
    SELECT *, sum(strlen(code) + 1) OVER (PARTITION BY emplid, code_set ORDER BY place) - 1 AS bytes
    FROM listed
    WHERE code_set <> 'TYPE' OR place <= 999
), lists AS (
    SELECT emplid, code_set,
           if(max(bytes) <= 4000,
              string_agg(code, ',' ORDER BY place),
              concat(string_agg(code, ',' ORDER BY place) FILTER (bytes <= 3972),
                     ',...(', count(*) FILTER (bytes > 3972), ')')) AS codes
    FROM measured
    GROUP BY ALL
)
SELECT emplid,
       max(codes) FILTER (code_set = 'TYPE') AS constituent_types,
       max(codes) FILTER (code_set = 'SERVICE') AS service_indicators,
       max(codes) FILTER (code_set = 'INVOLVEMENT') AS involvement_codes
FROM crm_personal_data
LEFT JOIN lists USING (emplid)
GROUP BY emplid

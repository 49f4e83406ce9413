-- uses: champion_predictions
WITH RECURSIVE months AS (
    SELECT datevalue, count(*) AS n, row_number() OVER (ORDER BY datevalue) AS step
    FROM champion_predictions GROUP BY datevalue
), states AS (
    -- Every customer after each month of each replay.
    SELECT DISTINCT unnest([0, 90]) AS rest_days, 0::BIGINT AS step, unique_customer_identifier,
           false AS chosen, 0 AS label, NULL::DATE AS last_contact, 0 AS contacts, 0 AS reached
    FROM champion_predictions
    UNION ALL
    SELECT rest_days, step, unique_customer_identifier, chosen, label,
           if(chosen, datevalue, last_contact), contacts + chosen::INTEGER,
           reached + if(chosen, label, 0)
    FROM (
        SELECT rest_days, months.step, unique_customer_identifier, datevalue, scored.label,
               last_contact, contacts, reached,
               score IS NOT NULL AND coalesce(datevalue - last_contact > rest_days, true)
                   AS eligible,
               eligible AND ceil(n / 10) >= row_number() OVER (
                   PARTITION BY rest_days, eligible
                   ORDER BY score DESC, unique_customer_identifier) AS chosen
        FROM states JOIN months ON months.step = states.step + 1
        LEFT JOIN champion_predictions scored USING (unique_customer_identifier, datevalue)
    )
), counted AS (
    SELECT rest_days, datevalue, n, count(*) FILTER (chosen) AS contacted,
           count(*) FILTER (chosen AND contacts > 1) AS repeat_contacts,
           count(*) FILTER (chosen AND label = 0) AS wasted_contacts,
           count(*) FILTER (chosen AND label = 1 AND reached = 1) AS leavers_reached
    FROM states JOIN months USING (step) GROUP BY ALL
)
SELECT *, sum(leavers_reached) OVER (PARTITION BY rest_days ORDER BY datevalue) / (
              SELECT nullif(count(DISTINCT unique_customer_identifier), 0) FROM champion_predictions
              WHERE label = 1 AND datevalue <= counted.datevalue) AS cumulative_reach
FROM counted

-- Claim-entity pair counts of the exploratory join on year and upper-cased region and month.
WITH c AS (SELECT date_of_loss_year AS year, upper(region) AS region, upper(month_of_year) AS month, count(*) AS claim_rows
           FROM crash_claims GROUP BY ALL),
e AS (SELECT year, upper(region) AS region, upper(month) AS month, count(*) AS entity_rows FROM police_entity GROUP BY ALL)
SELECT year, region, month, claim_rows, entity_rows, claim_rows * entity_rows AS pairs
FROM c JOIN e USING (year, region, month)

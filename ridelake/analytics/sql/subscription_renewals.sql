WITH passes AS (
    SELECT DISTINCT userid, subscriptiontypeid, validfrom,
           (validfrom + INTERVAL 1 YEAR)::DATE AS expiry
    FROM subscriptions
    WHERE userid IS NOT NULL
), judged AS (
    SELECT *,
           EXISTS (SELECT 1
                   FROM subscriptions s
                   WHERE s.userid = p.userid
                     AND s.validfrom > p.validfrom AND s.validfrom <= expiry + 30) AS followed
    FROM passes p
    WHERE expiry + 30 <= (SELECT max(validfrom) FROM subscriptions)
)
SELECT subscriptiontypeid,
       year(expiry)::INT AS year,
       count(*) AS expired,
       count(*) FILTER (followed) AS renewed,
       renewed / expired AS renewal_rate
FROM judged
GROUP BY 1, 2

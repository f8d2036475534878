-- Each region's education shares in 2011 and 2021.
-- uses: region_weighted_shares
SELECT region, wanted AS category,
       sum(if(shares.category = wanted, share, 0)) FILTER (year = 2011) AS share_2011,
       sum(if(shares.category = wanted, share, 0)) FILTER (year = 2021) AS share_2021,
       share_2021 - share_2011 AS share_change
FROM (SELECT *, unnest(['PRIMARY', 'SECONDARY', 'UNIVERSITY']) AS wanted FROM region_weighted_shares) AS shares
WHERE year IN (2011, 2021)
GROUP BY region, wanted

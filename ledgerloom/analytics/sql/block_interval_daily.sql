SELECT date, count(*) AS blocks, count(*) FILTER (parent IS NULL) AS missing_parent,
       count(*) FILTER (rise <> 1) AS wrong_height, count(*) FILTER (seconds <= 0) AS clock_faults,
       avg(seconds) FILTER (seconds > 0) AS mean_interval,
       try_cast(max(seconds) FILTER (seconds > 0) AS BIGINT) AS max_interval
FROM (SELECT b.date, p.hash AS parent, b.number::HUGEINT - p.number AS rise,
             b.timestamp::HUGEINT - p.timestamp AS seconds
      FROM blocks b LEFT JOIN blocks p ON p.hash = b.parent_hash)
GROUP BY date

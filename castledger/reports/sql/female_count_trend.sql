WITH counts (year, d, a) AS (FROM female_count WHERE year > 0)
SELECT this.year, this.d AS directors, this.a AS actors,
       this.d - max(past.d) FILTER (past.year = this.year - 1) AS directors_change,
       this.a - max(past.a) FILTER (past.year = this.year - 1) AS actors_change,
       sum(past.d)::BIGINT AS directors_total, sum(past.a)::BIGINT AS actors_total,
       sum(past.d) FILTER (past.year > this.year - 5) / sum(past.a) FILTER (past.year > this.year - 5) AS ratio_5y
FROM counts this JOIN counts past ON past.year <= this.year
GROUP BY this.year, this.d, this.a

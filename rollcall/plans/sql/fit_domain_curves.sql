-- Logistic fit of correctness on ability gap per payload and non-writing domain.
-- Newton steps from zero run as a recursive query (35 steps, converged once a step is
-- below 1e-8); the covariance is the inverse observed information at the optimum.
-- Groups whose outcomes do not overlap in delta have no finite optimum and no fit.
WITH RECURSIVE
d AS (SELECT payload_id, domain_name, delta AS x, CAST(y AS DOUBLE) AS y
      FROM ({{scored_responses}}) WHERE domain_name IS DISTINCT FROM 'Writing'),
st AS (SELECT payload_id, domain_name, count(*) AS n,
              min(x) FILTER (WHERE y = 1) AS min1, max(x) FILTER (WHERE y = 1) AS max1,
              min(x) FILTER (WHERE y = 0) AS min0, max(x) FILTER (WHERE y = 0) AS max0
       FROM d GROUP BY payload_id, domain_name),
it(payload_id, domain_name, k, b0, b1, step) AS (
  SELECT payload_id, domain_name, 0, 0.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE FROM st
  WHERE min1 < max0 AND min0 < max1
  UNION ALL
  SELECT payload_id, domain_name, k + 1, b0 + d0, b1 + d1, greatest(abs(d0), abs(d1))
  FROM (SELECT it.payload_id, it.domain_name, it.k, it.b0, it.b1,
               (sum(l.w * d.x * d.x) * sum(l.r) - sum(l.w * d.x) * sum(l.r * d.x))
                 / (sum(l.w) * sum(l.w * d.x * d.x) - sum(l.w * d.x) * sum(l.w * d.x)) AS d0,
               (sum(l.w) * sum(l.r * d.x) - sum(l.w * d.x) * sum(l.r))
                 / (sum(l.w) * sum(l.w * d.x * d.x) - sum(l.w * d.x) * sum(l.w * d.x)) AS d1
        FROM it JOIN d ON d.payload_id = it.payload_id AND d.domain_name = it.domain_name,
             LATERAL (SELECT 1 / (1 + exp(-(it.b0 + it.b1 * d.x))) AS p) q,
             LATERAL (SELECT q.p * (1 - q.p) AS w, d.y - q.p AS r) l
        WHERE it.k < 35
        GROUP BY it.payload_id, it.domain_name, it.k, it.b0, it.b1) s),
fin AS (SELECT payload_id, domain_name, b0, b1, conv
        FROM (SELECT *, bool_or(step < 1e-8) OVER (PARTITION BY payload_id, domain_name) AS conv,
                     row_number() OVER (PARTITION BY payload_id, domain_name ORDER BY k DESC) AS rn
              FROM it) WHERE rn = 1),
h AS (SELECT f.payload_id, f.domain_name, f.b0, f.b1, f.conv,
             sum(l.w) AS h00, sum(l.w * d.x) AS h01, sum(l.w * d.x * d.x) AS h11
      FROM fin f JOIN d ON d.payload_id = f.payload_id AND d.domain_name = f.domain_name,
           LATERAL (SELECT 1 / (1 + exp(-(f.b0 + f.b1 * d.x))) AS p) q,
           LATERAL (SELECT q.p * (1 - q.p) AS w) l
      GROUP BY f.payload_id, f.domain_name, f.b0, f.b1, f.conv)
SELECT st.payload_id, st.domain_name, st.n,
       CASE WHEN h.conv THEN h.b0 END AS intercept, CASE WHEN h.conv THEN h.b1 END AS slope,
       CASE WHEN h.conv THEN h.h11 / (h.h00 * h.h11 - h.h01 * h.h01) END AS var_intercept,
       CASE WHEN h.conv THEN -h.h01 / (h.h00 * h.h11 - h.h01 * h.h01) END AS cov,
       CASE WHEN h.conv THEN h.h00 / (h.h00 * h.h11 - h.h01 * h.h01) END AS var_slope,
       coalesce(h.conv, false) AS converged
FROM st LEFT JOIN h ON h.payload_id = st.payload_id AND h.domain_name = st.domain_name

-- Trainer profile from training records joined to every record; nulls take medians over training rows.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test),
f AS (SELECT b.*, coalesce(b.trainer, 'Unknown') AS tk, coalesce(num_total_trainings, m.med) AS ntt FROM b JOIN (SELECT split, median(num_total_trainings) med FROM b GROUP BY split) m ON b.split = m.split),
p AS (SELECT tk, round(avg(ntt), 3) a, round(stddev_samp(ntt), 3) s, round(avg(adopted_within_07_days), 3) r, round(count(*)::DOUBLE, 3) n FROM f WHERE split = 'train' GROUP BY tk),
j AS (SELECT f.ID, f.split, p.a, p.s, p.r, p.n FROM f LEFT JOIN p ON f.tk = p.tk),
md AS (SELECT median(a) ma, median(s) ms, median(r) mr, median(n) mn FROM j WHERE split = 'train')
SELECT ID, coalesce(a, ma)::DOUBLE AS trainer_avg_trainings, coalesce(s, ms)::DOUBLE AS trainer_std_trainings, coalesce(r, mr)::DOUBLE AS trainer_adoption_rate,
  coalesce(n, mn)::DOUBLE AS trainer_farmers_count FROM j, md

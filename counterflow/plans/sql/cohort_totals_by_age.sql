WITH latest AS (
    SELECT * FROM progress_rows
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY reported_at DESC) = 1
),
items AS (
    SELECT region_id, reported_at, '0_24' AS age_group, 1 AS dose, cohort_0_24_m_1 + cohort_0_24_w_1 + cohort_0_24_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '25_34' AS age_group, 1 AS dose, cohort_25_34_m_1 + cohort_25_34_w_1 + cohort_25_34_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '35_44' AS age_group, 1 AS dose, cohort_35_44_m_1 + cohort_35_44_w_1 + cohort_35_44_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '45_54' AS age_group, 1 AS dose, cohort_45_54_m_1 + cohort_45_54_w_1 + cohort_45_54_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '55_64' AS age_group, 1 AS dose, cohort_55_64_m_1 + cohort_55_64_w_1 + cohort_55_64_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '65_74' AS age_group, 1 AS dose, cohort_65_74_m_1 + cohort_65_74_w_1 + cohort_65_74_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '75_84' AS age_group, 1 AS dose, cohort_75_84_m_1 + cohort_75_84_w_1 + cohort_75_84_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '85_up' AS age_group, 1 AS dose, cohort_85_up_m_1 + cohort_85_up_w_1 + cohort_85_up_d_1 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '0_24' AS age_group, 2 AS dose, cohort_0_24_m_2 + cohort_0_24_w_2 + cohort_0_24_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '25_34' AS age_group, 2 AS dose, cohort_25_34_m_2 + cohort_25_34_w_2 + cohort_25_34_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '35_44' AS age_group, 2 AS dose, cohort_35_44_m_2 + cohort_35_44_w_2 + cohort_35_44_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '45_54' AS age_group, 2 AS dose, cohort_45_54_m_2 + cohort_45_54_w_2 + cohort_45_54_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '55_64' AS age_group, 2 AS dose, cohort_55_64_m_2 + cohort_55_64_w_2 + cohort_55_64_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '65_74' AS age_group, 2 AS dose, cohort_65_74_m_2 + cohort_65_74_w_2 + cohort_65_74_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '75_84' AS age_group, 2 AS dose, cohort_75_84_m_2 + cohort_75_84_w_2 + cohort_75_84_d_2 AS people FROM latest
    UNION ALL SELECT region_id, reported_at, '85_up' AS age_group, 2 AS dose, cohort_85_up_m_2 + cohort_85_up_w_2 + cohort_85_up_d_2 AS people FROM latest
)
SELECT region_id, reported_at, age_group, CAST(dose AS INTEGER) AS dose, people FROM items

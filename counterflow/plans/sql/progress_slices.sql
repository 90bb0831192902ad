WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
slices AS (
    SELECT 0 AS days_back, * FROM p WHERE day = DATE '2022-05-31'
    UNION ALL SELECT 7, * FROM p WHERE day = DATE '2022-05-24'
    UNION ALL SELECT 28, * FROM p WHERE day = DATE '2022-05-03'
),
wide AS (
    SELECT days_back, reported_at, region_id, region_name, [
        struct_pack(measure := 'population', value := CAST(population AS DOUBLE)),
        struct_pack(measure := 'doses', value := CAST(doses AS DOUBLE)),
        struct_pack(measure := 'doses_pct', value := CAST(doses_pct AS DOUBLE)),
        struct_pack(measure := 'started', value := CAST(started AS DOUBLE)),
        struct_pack(measure := 'started_pct', value := CAST(started_pct AS DOUBLE)),
        struct_pack(measure := 'completed', value := CAST(completed AS DOUBLE)),
        struct_pack(measure := 'completed_pct', value := CAST(completed_pct AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_m_1', value := CAST(cohort_0_24_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_w_1', value := CAST(cohort_0_24_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_d_1', value := CAST(cohort_0_24_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_m_1', value := CAST(cohort_25_34_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_w_1', value := CAST(cohort_25_34_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_d_1', value := CAST(cohort_25_34_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_m_1', value := CAST(cohort_35_44_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_w_1', value := CAST(cohort_35_44_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_d_1', value := CAST(cohort_35_44_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_m_1', value := CAST(cohort_45_54_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_w_1', value := CAST(cohort_45_54_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_d_1', value := CAST(cohort_45_54_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_m_1', value := CAST(cohort_55_64_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_w_1', value := CAST(cohort_55_64_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_d_1', value := CAST(cohort_55_64_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_m_1', value := CAST(cohort_65_74_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_w_1', value := CAST(cohort_65_74_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_d_1', value := CAST(cohort_65_74_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_m_1', value := CAST(cohort_75_84_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_w_1', value := CAST(cohort_75_84_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_d_1', value := CAST(cohort_75_84_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_m_1', value := CAST(cohort_85_up_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_w_1', value := CAST(cohort_85_up_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_d_1', value := CAST(cohort_85_up_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_m_2', value := CAST(cohort_0_24_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_w_2', value := CAST(cohort_0_24_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_d_2', value := CAST(cohort_0_24_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_m_2', value := CAST(cohort_25_34_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_w_2', value := CAST(cohort_25_34_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_d_2', value := CAST(cohort_25_34_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_m_2', value := CAST(cohort_35_44_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_w_2', value := CAST(cohort_35_44_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_d_2', value := CAST(cohort_35_44_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_m_2', value := CAST(cohort_45_54_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_w_2', value := CAST(cohort_45_54_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_d_2', value := CAST(cohort_45_54_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_m_2', value := CAST(cohort_55_64_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_w_2', value := CAST(cohort_55_64_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_d_2', value := CAST(cohort_55_64_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_m_2', value := CAST(cohort_65_74_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_w_2', value := CAST(cohort_65_74_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_d_2', value := CAST(cohort_65_74_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_m_2', value := CAST(cohort_75_84_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_w_2', value := CAST(cohort_75_84_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_d_2', value := CAST(cohort_75_84_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_m_2', value := CAST(cohort_85_up_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_w_2', value := CAST(cohort_85_up_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_d_2', value := CAST(cohort_85_up_d_2 AS DOUBLE)),
        struct_pack(measure := 'product_biontechpfizer_1', value := CAST(product_biontechpfizer_1 AS DOUBLE)),
        struct_pack(measure := 'product_moderna_1', value := CAST(product_moderna_1 AS DOUBLE)),
        struct_pack(measure := 'product_astrazeneca_1', value := CAST(product_astrazeneca_1 AS DOUBLE)),
        struct_pack(measure := 'product_biontechpfizer_2', value := CAST(product_biontechpfizer_2 AS DOUBLE)),
        struct_pack(measure := 'product_moderna_2', value := CAST(product_moderna_2 AS DOUBLE)),
        struct_pack(measure := 'product_astrazeneca_2', value := CAST(product_astrazeneca_2 AS DOUBLE))
    ] AS cells
    FROM slices
)
SELECT CAST(days_back AS INTEGER) AS days_back, reported_at, region_id, region_name, c.measure, c.value
FROM (SELECT *, unnest(cells) AS c FROM wide)

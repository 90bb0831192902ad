WITH p AS (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM progress_rows
),
now AS (SELECT * FROM p WHERE day = DATE '2022-05-31'),
past AS (SELECT * FROM p WHERE day = DATE '2022-05-31' - 28),
wide AS (
    SELECT now.region_id, now.region_name, now.reported_at, now.reported_at - past.reported_at AS reported_at_diff,
    [
        struct_pack(measure := 'population', value := CAST(now.population AS DOUBLE), value_diff := CAST(now.population - past.population AS DOUBLE)),
        struct_pack(measure := 'doses', value := CAST(now.doses AS DOUBLE), value_diff := CAST(now.doses - past.doses AS DOUBLE)),
        struct_pack(measure := 'doses_pct', value := CAST(now.doses_pct AS DOUBLE), value_diff := CAST(now.doses_pct - past.doses_pct AS DOUBLE)),
        struct_pack(measure := 'started', value := CAST(now.started AS DOUBLE), value_diff := CAST(now.started - past.started AS DOUBLE)),
        struct_pack(measure := 'started_pct', value := CAST(now.started_pct AS DOUBLE), value_diff := CAST(now.started_pct - past.started_pct AS DOUBLE)),
        struct_pack(measure := 'completed', value := CAST(now.completed AS DOUBLE), value_diff := CAST(now.completed - past.completed AS DOUBLE)),
        struct_pack(measure := 'completed_pct', value := CAST(now.completed_pct AS DOUBLE), value_diff := CAST(now.completed_pct - past.completed_pct AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_m_1', value := CAST(now.cohort_0_24_m_1 AS DOUBLE), value_diff := CAST(now.cohort_0_24_m_1 - past.cohort_0_24_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_w_1', value := CAST(now.cohort_0_24_w_1 AS DOUBLE), value_diff := CAST(now.cohort_0_24_w_1 - past.cohort_0_24_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_d_1', value := CAST(now.cohort_0_24_d_1 AS DOUBLE), value_diff := CAST(now.cohort_0_24_d_1 - past.cohort_0_24_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_m_1', value := CAST(now.cohort_25_34_m_1 AS DOUBLE), value_diff := CAST(now.cohort_25_34_m_1 - past.cohort_25_34_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_w_1', value := CAST(now.cohort_25_34_w_1 AS DOUBLE), value_diff := CAST(now.cohort_25_34_w_1 - past.cohort_25_34_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_d_1', value := CAST(now.cohort_25_34_d_1 AS DOUBLE), value_diff := CAST(now.cohort_25_34_d_1 - past.cohort_25_34_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_m_1', value := CAST(now.cohort_35_44_m_1 AS DOUBLE), value_diff := CAST(now.cohort_35_44_m_1 - past.cohort_35_44_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_w_1', value := CAST(now.cohort_35_44_w_1 AS DOUBLE), value_diff := CAST(now.cohort_35_44_w_1 - past.cohort_35_44_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_d_1', value := CAST(now.cohort_35_44_d_1 AS DOUBLE), value_diff := CAST(now.cohort_35_44_d_1 - past.cohort_35_44_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_m_1', value := CAST(now.cohort_45_54_m_1 AS DOUBLE), value_diff := CAST(now.cohort_45_54_m_1 - past.cohort_45_54_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_w_1', value := CAST(now.cohort_45_54_w_1 AS DOUBLE), value_diff := CAST(now.cohort_45_54_w_1 - past.cohort_45_54_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_d_1', value := CAST(now.cohort_45_54_d_1 AS DOUBLE), value_diff := CAST(now.cohort_45_54_d_1 - past.cohort_45_54_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_m_1', value := CAST(now.cohort_55_64_m_1 AS DOUBLE), value_diff := CAST(now.cohort_55_64_m_1 - past.cohort_55_64_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_w_1', value := CAST(now.cohort_55_64_w_1 AS DOUBLE), value_diff := CAST(now.cohort_55_64_w_1 - past.cohort_55_64_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_d_1', value := CAST(now.cohort_55_64_d_1 AS DOUBLE), value_diff := CAST(now.cohort_55_64_d_1 - past.cohort_55_64_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_m_1', value := CAST(now.cohort_65_74_m_1 AS DOUBLE), value_diff := CAST(now.cohort_65_74_m_1 - past.cohort_65_74_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_w_1', value := CAST(now.cohort_65_74_w_1 AS DOUBLE), value_diff := CAST(now.cohort_65_74_w_1 - past.cohort_65_74_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_d_1', value := CAST(now.cohort_65_74_d_1 AS DOUBLE), value_diff := CAST(now.cohort_65_74_d_1 - past.cohort_65_74_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_m_1', value := CAST(now.cohort_75_84_m_1 AS DOUBLE), value_diff := CAST(now.cohort_75_84_m_1 - past.cohort_75_84_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_w_1', value := CAST(now.cohort_75_84_w_1 AS DOUBLE), value_diff := CAST(now.cohort_75_84_w_1 - past.cohort_75_84_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_d_1', value := CAST(now.cohort_75_84_d_1 AS DOUBLE), value_diff := CAST(now.cohort_75_84_d_1 - past.cohort_75_84_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_m_1', value := CAST(now.cohort_85_up_m_1 AS DOUBLE), value_diff := CAST(now.cohort_85_up_m_1 - past.cohort_85_up_m_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_w_1', value := CAST(now.cohort_85_up_w_1 AS DOUBLE), value_diff := CAST(now.cohort_85_up_w_1 - past.cohort_85_up_w_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_d_1', value := CAST(now.cohort_85_up_d_1 AS DOUBLE), value_diff := CAST(now.cohort_85_up_d_1 - past.cohort_85_up_d_1 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_m_2', value := CAST(now.cohort_0_24_m_2 AS DOUBLE), value_diff := CAST(now.cohort_0_24_m_2 - past.cohort_0_24_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_w_2', value := CAST(now.cohort_0_24_w_2 AS DOUBLE), value_diff := CAST(now.cohort_0_24_w_2 - past.cohort_0_24_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_0_24_d_2', value := CAST(now.cohort_0_24_d_2 AS DOUBLE), value_diff := CAST(now.cohort_0_24_d_2 - past.cohort_0_24_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_m_2', value := CAST(now.cohort_25_34_m_2 AS DOUBLE), value_diff := CAST(now.cohort_25_34_m_2 - past.cohort_25_34_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_w_2', value := CAST(now.cohort_25_34_w_2 AS DOUBLE), value_diff := CAST(now.cohort_25_34_w_2 - past.cohort_25_34_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_25_34_d_2', value := CAST(now.cohort_25_34_d_2 AS DOUBLE), value_diff := CAST(now.cohort_25_34_d_2 - past.cohort_25_34_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_m_2', value := CAST(now.cohort_35_44_m_2 AS DOUBLE), value_diff := CAST(now.cohort_35_44_m_2 - past.cohort_35_44_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_w_2', value := CAST(now.cohort_35_44_w_2 AS DOUBLE), value_diff := CAST(now.cohort_35_44_w_2 - past.cohort_35_44_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_35_44_d_2', value := CAST(now.cohort_35_44_d_2 AS DOUBLE), value_diff := CAST(now.cohort_35_44_d_2 - past.cohort_35_44_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_m_2', value := CAST(now.cohort_45_54_m_2 AS DOUBLE), value_diff := CAST(now.cohort_45_54_m_2 - past.cohort_45_54_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_w_2', value := CAST(now.cohort_45_54_w_2 AS DOUBLE), value_diff := CAST(now.cohort_45_54_w_2 - past.cohort_45_54_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_45_54_d_2', value := CAST(now.cohort_45_54_d_2 AS DOUBLE), value_diff := CAST(now.cohort_45_54_d_2 - past.cohort_45_54_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_m_2', value := CAST(now.cohort_55_64_m_2 AS DOUBLE), value_diff := CAST(now.cohort_55_64_m_2 - past.cohort_55_64_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_w_2', value := CAST(now.cohort_55_64_w_2 AS DOUBLE), value_diff := CAST(now.cohort_55_64_w_2 - past.cohort_55_64_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_55_64_d_2', value := CAST(now.cohort_55_64_d_2 AS DOUBLE), value_diff := CAST(now.cohort_55_64_d_2 - past.cohort_55_64_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_m_2', value := CAST(now.cohort_65_74_m_2 AS DOUBLE), value_diff := CAST(now.cohort_65_74_m_2 - past.cohort_65_74_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_w_2', value := CAST(now.cohort_65_74_w_2 AS DOUBLE), value_diff := CAST(now.cohort_65_74_w_2 - past.cohort_65_74_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_65_74_d_2', value := CAST(now.cohort_65_74_d_2 AS DOUBLE), value_diff := CAST(now.cohort_65_74_d_2 - past.cohort_65_74_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_m_2', value := CAST(now.cohort_75_84_m_2 AS DOUBLE), value_diff := CAST(now.cohort_75_84_m_2 - past.cohort_75_84_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_w_2', value := CAST(now.cohort_75_84_w_2 AS DOUBLE), value_diff := CAST(now.cohort_75_84_w_2 - past.cohort_75_84_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_75_84_d_2', value := CAST(now.cohort_75_84_d_2 AS DOUBLE), value_diff := CAST(now.cohort_75_84_d_2 - past.cohort_75_84_d_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_m_2', value := CAST(now.cohort_85_up_m_2 AS DOUBLE), value_diff := CAST(now.cohort_85_up_m_2 - past.cohort_85_up_m_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_w_2', value := CAST(now.cohort_85_up_w_2 AS DOUBLE), value_diff := CAST(now.cohort_85_up_w_2 - past.cohort_85_up_w_2 AS DOUBLE)),
        struct_pack(measure := 'cohort_85_up_d_2', value := CAST(now.cohort_85_up_d_2 AS DOUBLE), value_diff := CAST(now.cohort_85_up_d_2 - past.cohort_85_up_d_2 AS DOUBLE)),
        struct_pack(measure := 'product_biontechpfizer_1', value := CAST(now.product_biontechpfizer_1 AS DOUBLE), value_diff := CAST(now.product_biontechpfizer_1 - past.product_biontechpfizer_1 AS DOUBLE)),
        struct_pack(measure := 'product_moderna_1', value := CAST(now.product_moderna_1 AS DOUBLE), value_diff := CAST(now.product_moderna_1 - past.product_moderna_1 AS DOUBLE)),
        struct_pack(measure := 'product_astrazeneca_1', value := CAST(now.product_astrazeneca_1 AS DOUBLE), value_diff := CAST(now.product_astrazeneca_1 - past.product_astrazeneca_1 AS DOUBLE)),
        struct_pack(measure := 'product_biontechpfizer_2', value := CAST(now.product_biontechpfizer_2 AS DOUBLE), value_diff := CAST(now.product_biontechpfizer_2 - past.product_biontechpfizer_2 AS DOUBLE)),
        struct_pack(measure := 'product_moderna_2', value := CAST(now.product_moderna_2 AS DOUBLE), value_diff := CAST(now.product_moderna_2 - past.product_moderna_2 AS DOUBLE)),
        struct_pack(measure := 'product_astrazeneca_2', value := CAST(now.product_astrazeneca_2 AS DOUBLE), value_diff := CAST(now.product_astrazeneca_2 - past.product_astrazeneca_2 AS DOUBLE))
    ] AS cells
    FROM now JOIN past ON now.region_id = past.region_id
)
SELECT region_id, region_name, reported_at, reported_at_diff, c.measure, c.value, c.value_diff
FROM (SELECT *, unnest(cells) AS c FROM wide)

SELECT region_id, reported_at,
       started - (cohort_0_24_m_1 + cohort_0_24_w_1 + cohort_0_24_d_1 + cohort_25_34_m_1 + cohort_25_34_w_1 + cohort_25_34_d_1 + cohort_35_44_m_1 + cohort_35_44_w_1 + cohort_35_44_d_1 + cohort_45_54_m_1 + cohort_45_54_w_1 + cohort_45_54_d_1 + cohort_55_64_m_1 + cohort_55_64_w_1 + cohort_55_64_d_1 + cohort_65_74_m_1 + cohort_65_74_w_1 + cohort_65_74_d_1 + cohort_75_84_m_1 + cohort_75_84_w_1 + cohort_75_84_d_1 + cohort_85_up_m_1 + cohort_85_up_w_1 + cohort_85_up_d_1) AS started_gap,
       completed - (cohort_0_24_m_2 + cohort_0_24_w_2 + cohort_0_24_d_2 + cohort_25_34_m_2 + cohort_25_34_w_2 + cohort_25_34_d_2 + cohort_35_44_m_2 + cohort_35_44_w_2 + cohort_35_44_d_2 + cohort_45_54_m_2 + cohort_45_54_w_2 + cohort_45_54_d_2 + cohort_55_64_m_2 + cohort_55_64_w_2 + cohort_55_64_d_2 + cohort_65_74_m_2 + cohort_65_74_w_2 + cohort_65_74_d_2 + cohort_75_84_m_2 + cohort_75_84_w_2 + cohort_75_84_d_2 + cohort_85_up_m_2 + cohort_85_up_w_2 + cohort_85_up_d_2) AS completed_gap,
       doses - (product_biontechpfizer_1 + product_moderna_1 + product_astrazeneca_1 + product_biontechpfizer_2 + product_moderna_2 + product_astrazeneca_2) AS doses_gap
FROM progress_rows

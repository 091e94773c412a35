WITH strong AS (FROM {{seasonal_correlation}} WHERE n >= 20 AND r_pearson IS NOT NULL)
SELECT channel,
       row_number() OVER (ORDER BY greatest(abs(school.r_pearson), abs(holiday.r_pearson)) DESC, channel)::INT AS rank,
       school.r_pearson AS r_school,
       holiday.r_pearson AS r_holiday
FROM strong school JOIN strong holiday USING (channel)
WHERE school.period = 'escolar' AND holiday.period = 'vacaciones'
QUALIFY rank <= 20

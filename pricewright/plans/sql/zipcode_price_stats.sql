-- Sale price summary per zipcode over prepared sales.
SELECT zipcode,
       CAST(count(*) AS BIGINT) AS sales,
       avg(price) AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price,
       avg(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS avg_price_per_sqft
FROM (SELECT DISTINCT id, sale_date, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, view, condition, grade, sqft_above, sqft_basement, yr_built, yr_renovated, zipcode, lat, long, sqft_living15, sqft_lot15, CAST(2020 - yr_built AS INTEGER) AS age FROM house_sales WHERE price > 0) s
GROUP BY zipcode

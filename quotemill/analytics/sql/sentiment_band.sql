-- Aggregate: the band of the mean index.
['Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'][
  1 + (avg(index_value) > 25)::INT + (avg(index_value) > 45)::INT
    + (avg(index_value) > 55)::INT + (avg(index_value) > 75)::INT]

SELECT bin_no, bin_no * 2 AS bin_low, bin_no * 2 + 2 AS bin_high, count(net) AS line_count
FROM (SELECT CAST(n AS INTEGER) AS bin_no FROM range(50) t (n))
LEFT JOIN parsed_lines ON net >= bin_no * 2 AND net < bin_no * 2 + if(bin_no = 49, 2.001, 2)
GROUP BY bin_no

-- Stations per network flag and in two networks.
SELECT count(DISTINCT station_id) FILTER (WHERE gsn_flag = 'GSN') AS gsn,
       count(DISTINCT station_id) FILTER (WHERE hcn_crn_flag = 'HCN') AS hcn,
       count(DISTINCT station_id) FILTER (WHERE hcn_crn_flag = 'CRN') AS crn,
       count(DISTINCT station_id) FILTER (WHERE gsn_flag <> '' AND hcn_crn_flag <> '') AS two_networks
FROM stations

SELECT *
FROM unnest([25, 50, 100]::BIGINT[]) AS radii(radius_km), unnest([10, 20]::BIGINT[]) AS sizes(max_places),
     unnest([2, 3, 5]::BIGINT[]) AS needed(min_visits)

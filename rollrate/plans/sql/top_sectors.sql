WITH @panel@, @rates@, @exposure@, @sectors@
SELECT sector, sector_group, total_fcy FROM sector_groups

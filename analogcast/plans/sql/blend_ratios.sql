WITH
{blend_ratios}
SELECT * FROM ratios

SELECT year, us AS us_ai_impact, cn AS cn_ai_impact FROM subclass_impact WHERE cpc_subclass = 'G06N'

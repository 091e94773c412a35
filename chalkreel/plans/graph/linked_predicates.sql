SELECT DISTINCT channel, entity, p FROM {{link_external_facts}} WHERE source = 'pedia'

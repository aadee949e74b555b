SELECT id.delivery, id.node, id.v['@root'] AS root, id.v['@extension'] AS extension,
    id.v['@assigningAuthorityName'] AS authority
FROM xml_nodes id
JOIN xml_nodes role ON role.node = id.parent AND role.name = 'patientRole'
JOIN xml_nodes target ON target.node = role.parent AND target.name = 'recordTarget'
WHERE id.name = 'id'
